"""Analytics over the clean catalog (``published_catalog``): the tables behind the charts.

Multi-valued cells of the clean catalog hold elements joined by ``', '``. The analyses
split them on ``','``, strip each element and fold accents to ASCII so spellings group
together; directors are also title-cased for display. Rows whose directors cell is the
``'nr'`` placeholder are left out of genre and director statistics.

Every function takes ``(spark, data_dir)`` and returns a DataFrame; ``data_dir`` is the
folder holding the catalog's Parquet tables. The ``*_SQL`` constants state the same results
in DuckDB SQL over those tables and are used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from tablewash.functions.text import fold_ascii, nan_to_null, split_trimmed, title_case_ascii
from tablewash.operators import aggregate, relational, text
from tablewash.plans.sql_snippets import fold_sql, split_strip_sql, title_sql
from tablewash.session import scratch_path
from tablewash.sources.csv_folder import read_csv_folder, write_csv_folder
from tablewash.sources.tables import read_table

TOP_K = 15
PREVIEW_ROWS = 200

# Schema of the clean catalog as a CSV file holds it (no row_id).
CLEAN_SCHEMA = StructType([
    StructField("movie_title", StringType()),
    StructField("content_rating", StringType()),
    StructField("genres", StringType()),
    StructField("directors", StringType()),
    StructField("authors", StringType()),
    StructField("actors", StringType()),
    StructField("original_release_date", DateType()),
    StructField("streaming_release_date", DateType()),
    StructField("runtime", DoubleType()),
    StructField("production_company", StringType()),
    StructField("tomatometer_status", StringType()),
    StructField("tomatometer_rating", DoubleType()),
    StructField("audience_status", StringType()),
    StructField("audience_rating", DoubleType()),
])
CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]


def published(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "published_catalog")


def known_director_rows(catalog: DataFrame) -> DataFrame:
    """Rows whose directors cell is not exactly the ``'nr'`` placeholder (nulls stay)."""
    return relational.exclude_value(catalog, "directors", "nr")


def genre_elements(catalog: DataFrame) -> DataFrame:
    """One row per folded genre element of the rows with a known director."""
    return known_director_rows(catalog).select(
        F.explode(F.transform(split_trimmed("genres", ","), fold_ascii)).alias("genre"), "audience_rating"
    )


def director_names(catalog: DataFrame) -> DataFrame:
    """One row per credited director (split, stripped, folded, title-cased)."""
    names = F.transform(split_trimmed("directors", ","), lambda d: title_case_ascii(fold_ascii(d)))
    return known_director_rows(catalog).select(F.explode(names).alias("director"))


_KNOWN = "FROM published_catalog WHERE directors IS DISTINCT FROM 'nr'"
_GENRE_ELEMENTS_SQL = (
    f"SELECT {fold_sql('g')} AS genre, audience_rating FROM "
    f"(SELECT unnest({split_strip_sql('genres')}) AS g, audience_rating {_KNOWN})"
)
_DIRECTOR_ELEMENTS_SQL = (
    f"SELECT {title_sql(fold_sql('d'))} AS director FROM "
    f"(SELECT unnest({split_strip_sql('directors')}) AS d {_KNOWN})"
)


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every genre among movies with a known director."""
    return aggregate.value_counts(genre_elements(published(spark, data_dir)), "genre", "genre")


GENRE_COUNTS_SQL = f"SELECT genre, count(*) AS movie_count FROM ({_GENRE_ELEMENTS_SQL}) GROUP BY genre"


def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 most common genres, ties broken by genre in code-point order."""
    counts = genre_counts(spark, data_dir)
    return relational.top_k(counts, [F.col("movie_count").desc(), F.col("genre").asc()], TOP_K)


TOP_GENRES_SQL = f"{GENRE_COUNTS_SQL} ORDER BY movie_count DESC, genre LIMIT {TOP_K}"


def director_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of credited movies for every director; each co-director is credited."""
    return aggregate.value_counts(director_names(published(spark, data_dir)), "director", "director")


DIRECTOR_COUNTS_SQL = f"SELECT director, count(*) AS movie_count FROM ({_DIRECTOR_ELEMENTS_SQL}) GROUP BY director"


def director_mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean critics' and audience rating of every director, the basis for ranking them.

    Each co-director is credited with the whole movie. NaN ratings are ignored.
    """
    names = F.transform(split_trimmed("directors", ","), lambda d: title_case_ascii(fold_ascii(d)))
    credited = known_director_rows(published(spark, data_dir)).select(
        F.explode(names).alias("director"), "tomatometer_rating", "audience_rating"
    )
    return credited.groupBy("director").agg(
        F.count(F.lit(1)).alias("movie_count"),
        F.avg(nan_to_null("tomatometer_rating")).alias("mean_tomatometer_rating"),
        F.avg(nan_to_null("audience_rating")).alias("mean_audience_rating"),
    )


DIRECTOR_MEAN_RATINGS_SQL = f"""
SELECT {title_sql(fold_sql('d'))} AS director, count(*) AS movie_count,
       avg(tomatometer_rating) FILTER (WHERE NOT isnan(tomatometer_rating)) AS mean_tomatometer_rating,
       avg(audience_rating) FILTER (WHERE NOT isnan(audience_rating)) AS mean_audience_rating
FROM (SELECT unnest({split_strip_sql('directors')}) AS d, tomatometer_rating, audience_rating {_KNOWN})
GROUP BY 1
"""


# Elements of the people lists that stand for nobody, or belong to the name before them.
NO_PERSONS = ("", "nr", "jr.")


def director_actor_collaborations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every director and actor who made a movie together, and how many.

    A movie is one title, release date and list of directors, however many rows have it, and its
    cast is that of all of them. Names are compared without accents.
    """
    key = ["movie_title", "original_release_date", "directors"]
    people = lambda names: F.array_except(F.transform(split_trimmed(names, ","), fold_ascii), F.array(*map(F.lit, NO_PERSONS)))
    cast = published(spark, data_dir).select(*key, F.explode(people("actors")).alias("actor")).distinct()
    pairs = cast.select("actor", F.explode(people("directors")).alias("director")).filter("director <> actor")
    return pairs.groupBy("director", "actor").agg(F.count(F.lit(1)).alias("movie_count"))


def _people_sql(role: str) -> str:
    movie = "movie_title, original_release_date, directors"
    return f"(SELECT DISTINCT {movie}, {fold_sql('p')} AS {role} FROM (SELECT *, unnest({split_strip_sql(role + 's')}) AS p FROM published_catalog))"


DIRECTOR_ACTOR_COLLABORATIONS_SQL = f"""
SELECT director, actor, count(*) AS movie_count
FROM {_people_sql('director')} d JOIN {_people_sql('actor')} a
  ON d.movie_title = a.movie_title AND d.original_release_date = a.original_release_date AND d.directors = a.directors
WHERE director <> actor AND director NOT IN ('', 'nr', 'jr.') AND actor NOT IN ('', 'nr', 'jr.')
GROUP BY ALL
"""


def clean_catalog_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies the clean catalog lists more than once because their raw spellings differed.

    ``row_ids`` is ascending: a deduplication in file order would keep the first.
    """
    key = ["movie_title", "original_release_date", "directors"]
    return (
        published(spark, data_dir)
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("listings"), F.sort_array(F.collect_list("row_id")).alias("row_ids"))
        .filter("listings > 1")
    )


CLEAN_CATALOG_DUPLICATES_SQL = """
SELECT movie_title, original_release_date, directors, count(*) AS listings, list(row_id ORDER BY row_id) AS row_ids
FROM published_catalog GROUP BY ALL HAVING count(*) > 1
"""


def top_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 most prolific directors, ties broken by name in code-point order."""
    counts = director_counts(spark, data_dir)
    return relational.top_k(counts, [F.col("movie_count").desc(), F.col("director").asc()], TOP_K)


TOP_DIRECTORS_SQL = f"{DIRECTOR_COUNTS_SQL} ORDER BY movie_count DESC, director LIMIT {TOP_K}"


def top_genres_by_audience_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 genres with the highest exact median audience rating."""
    medians = aggregate.group_median(genre_elements(published(spark, data_dir)), ["genre"], "audience_rating", "median_audience_rating")
    rated = medians.filter(F.col("median_audience_rating").isNotNull())
    return relational.top_k(rated, [F.col("median_audience_rating").desc(), F.col("genre").asc()], TOP_K)


TOP_GENRES_BY_AUDIENCE_MEDIAN_SQL = (
    "SELECT genre, median_audience_rating FROM ("
    f"SELECT genre, quantile_cont(audience_rating, 0.5)::DOUBLE AS median_audience_rating FROM ({_GENRE_ELEMENTS_SQL}) "
    "WHERE audience_rating IS NOT NULL GROUP BY genre) "
    f"ORDER BY median_audience_rating DESC, genre LIMIT {TOP_K}"
)


def approx_genre_median_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median audience rating per genre, in bounded memory per group.

    ``percentile_approx`` with accuracy 10,000 returns an actual rating whose rank is within
    1/10,000 of the count from the median rank, which suits genres too large for an exact
    median buffer.
    """
    elems = genre_elements(published(spark, data_dir)).filter(F.col("audience_rating").isNotNull())
    return elems.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("audience_rating", 0.5, 10000).cast("double").alias("approx_median"),
    )


def yearly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean critics' and audience rating per release year after 1900."""
    catalog = published(spark, data_dir).withColumn("release_year", F.year("original_release_date"))
    recent = relational.filter_above(catalog, "release_year", 1900)
    return aggregate.group_mean(
        recent, ["release_year"], ["tomatometer_rating", "audience_rating"], ["avg_tomatometer_rating", "avg_audience_rating"]
    )


YEARLY_RATING_TREND_SQL = (
    "SELECT year(original_release_date)::INTEGER AS release_year, avg(tomatometer_rating) AS avg_tomatometer_rating, "
    "avg(audience_rating) AS avg_audience_rating FROM published_catalog "
    "WHERE year(original_release_date) > 1900 GROUP BY 1"
)


def _histogram_sql(table: str, col: str) -> str:
    return f"""
WITH v AS (SELECT {col} AS x FROM {table} WHERE {col} IS NOT NULL AND NOT isnan({col})),
r0 AS (SELECT min(x) AS lo0, max(x) AS hi0 FROM v),
r AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r0),
w AS (SELECT lo, hi, (hi - lo) / 20.0 AS w FROM r),
b AS (SELECT i::INTEGER AS bin, lo + (i - 1)::DOUBLE * w AS bin_start, lo + i::DOUBLE * w AS bin_end
      FROM w, range(1, 21) t(i) WHERE lo IS NOT NULL)
SELECT b.bin, b.bin_start, b.bin_end,
       (SELECT count(*) FROM v WHERE x >= b.bin_start AND (b.bin = 20 OR x < (SELECT bin_start FROM b b2 WHERE b2.bin = b.bin + 1))) AS movie_count
FROM b"""


def audience_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty equal-width bins of audience rating, empty bins included."""
    return aggregate.histogram(spark, published(spark, data_dir), "audience_rating", 20)


AUDIENCE_RATING_HISTOGRAM_SQL = _histogram_sql("published_catalog", "audience_rating")


def tomatometer_status_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percentage share of each critics' status: the data of a pie chart."""
    return aggregate.value_shares(published(spark, data_dir), "tomatometer_status")


TOMATOMETER_STATUS_SHARES_SQL = (
    "SELECT tomatometer_status, count(*) AS movie_count, "
    "round_even(100.0 * count(*) / sum(count(*)) OVER (), 1) AS percent "
    "FROM published_catalog WHERE tomatometer_status IS NOT NULL GROUP BY 1"
)


def release_year_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-width counts of release years, the 1900 sentinel included; last two years merged."""
    years = published(spark, data_dir).select(F.year("original_release_date").alias("year"))
    return aggregate.integer_histogram(years, "year")


RELEASE_YEAR_HISTOGRAM_SQL = """
WITH y AS (SELECT year(original_release_date)::INTEGER AS y FROM published_catalog WHERE original_release_date IS NOT NULL),
r AS (SELECT min(y) AS lo, max(y) AS hi FROM y),
b AS (SELECT s::INTEGER AS bin_start FROM r, range(lo, greatest(lo, hi - 1) + 1) t(s) WHERE lo IS NOT NULL)
SELECT bin_start, (SELECT count(*) FROM y, r WHERE least(y, greatest(lo, hi - 1)) = b.bin_start) AS movie_count FROM b
"""


def perfect_score_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of movies beside the number rated 100 by both critics and audience."""
    catalog = published(spark, data_dir)
    perfect = (F.col("tomatometer_rating") == 100) & (F.col("audience_rating") == 100)
    return aggregate.count_matching(catalog, perfect, "movie_count", "perfect_count")


PERFECT_SCORE_KPI_SQL = (
    "SELECT count(*) AS movie_count, count(*) FILTER (WHERE tomatometer_rating = 100 AND audience_rating = 100) AS perfect_count "
    "FROM published_catalog"
)


def exclude_unknown_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose directors cell is not the placeholder ``'nr'``; all columns unchanged."""
    return known_director_rows(published(spark, data_dir))


EXCLUDE_UNKNOWN_DIRECTORS_SQL = f"SELECT * {_KNOWN}"


def _perfect_fresh(df: DataFrame) -> DataFrame:
    return relational.filter_where(
        df,
        F.col("tomatometer_rating") == 100,
        F.col("audience_rating") == 100,
        F.col("tomatometer_status") == "fresh",
    )


def perfect_fresh_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies with both ratings 100 and critics' status exactly ``fresh``."""
    return _perfect_fresh(published(spark, data_dir))


PERFECT_FRESH_MOVIES_SQL = (
    "SELECT * FROM published_catalog WHERE tomatometer_rating = 100 AND audience_rating = 100 AND tomatometer_status = 'fresh'"
)


def movies_after_1900(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies released after 1900, which removes the unknown-date sentinel."""
    catalog = published(spark, data_dir)
    return catalog.filter(F.year("original_release_date") > 1900)


MOVIES_AFTER_1900_SQL = "SELECT * FROM published_catalog WHERE year(original_release_date) > 1900"


def first_rows_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 200 rows in file order, for a person to look at."""
    return relational.first_rows(published(spark, data_dir), PREVIEW_ROWS, ["row_id"])


FIRST_ROWS_PREVIEW_SQL = f"SELECT * FROM published_catalog ORDER BY row_id LIMIT {PREVIEW_ROWS}"


def split_directors_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each directors cell as an ordered list of stripped names."""
    catalog = published(spark, data_dir)
    return text.split_to_list(catalog, "directors", "directors_list").select("row_id", "directors_list")


SPLIT_DIRECTORS_LIST_SQL = f"SELECT row_id, {split_strip_sql('directors')} AS directors_list FROM published_catalog"


def fold_names_ascii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Director names with accented Latin letters folded to ASCII."""
    catalog = published(spark, data_dir)
    return catalog.select("row_id", fold_ascii("directors").alias("directors_folded"))


FOLD_NAMES_ASCII_SQL = f"SELECT row_id, {fold_sql('directors')} AS directors_folded FROM published_catalog"


def title_case_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Director names as display names: split, stripped, folded and title-cased."""
    catalog = published(spark, data_dir)
    names = F.transform(split_trimmed("directors", ","), lambda d: title_case_ascii(fold_ascii(d)))
    return catalog.select("row_id", names.alias("directors_title"))


TITLE_CASE_DIRECTORS_SQL = (
    f"SELECT row_id, list_transform({split_strip_sql('directors')}, lambda d: {title_sql(fold_sql('d'))}) AS directors_title "
    "FROM published_catalog"
)


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per genre element with its 1-based position; a null cell gives one null row."""
    catalog = published(spark, data_dir).select("row_id", split_trimmed("genres", ",").alias("genres"))
    return text.explode_values(catalog, "genres", "genre", position="position", keep_empty=True).select(
        "row_id", "position", "genre"
    )


EXPLODE_GENRES_SQL = f"""
SELECT row_id, position::INTEGER AS position, genre FROM (
  SELECT row_id, unnest(generate_series(1, len(l))) AS position, unnest(l) AS genre
  FROM (SELECT row_id, {split_strip_sql('genres')} AS l FROM published_catalog WHERE genres IS NOT NULL))
UNION ALL SELECT row_id, NULL, NULL FROM published_catalog WHERE genres IS NULL
"""


def mean_ratings_by_content_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean critics' and audience rating per content rating."""
    return aggregate.group_mean(
        published(spark, data_dir),
        ["content_rating"],
        ["tomatometer_rating", "audience_rating"],
        ["avg_tomatometer_rating", "avg_audience_rating"],
    )


MEAN_RATINGS_BY_CONTENT_RATING_SQL = (
    "SELECT content_rating, avg(tomatometer_rating) AS avg_tomatometer_rating, avg(audience_rating) AS avg_audience_rating "
    "FROM published_catalog WHERE content_rating IS NOT NULL GROUP BY 1"
)


def csv_roundtrip(spark: SparkSession, catalog: DataFrame, path: str) -> DataFrame:
    """Write the clean columns as a headed CSV folder at ``path`` and read them back."""
    write_csv_folder(catalog.select(*CLEAN_COLUMNS), path)
    return read_csv_folder(spark, path, CLEAN_SCHEMA)


def clean_catalog_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean catalog written as CSV (without row_id) and read back with its schema."""
    path = scratch_path(spark, "clean_catalog_csv")
    return csv_roundtrip(spark, published(spark, data_dir), path)


CLEAN_CATALOG_CSV_ROUNDTRIP_SQL = "SELECT " + ", ".join(
    f"nullif({c}, '') AS {c}" if isinstance(f.dataType, StringType) else c for c, f in zip(CLEAN_COLUMNS, CLEAN_SCHEMA.fields)
) + " FROM published_catalog"


def reloaded_perfect_fresh_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perfect-score fresh movies, selected from the clean catalog after a CSV round trip."""
    path = scratch_path(spark, "reloaded_catalog_csv")
    return _perfect_fresh(csv_roundtrip(spark, published(spark, data_dir), path))


RELOADED_PERFECT_FRESH_MOVIES_SQL = (
    f"SELECT * FROM ({CLEAN_CATALOG_CSV_ROUNDTRIP_SQL}) "
    "WHERE tomatometer_rating = 100 AND audience_rating = 100 AND tomatometer_status = 'fresh'"
)

