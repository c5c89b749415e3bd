"""Queries over the raw catalog (``movie_records``): profiles and single cleaning steps.

The raw catalog is one row per line of the exported file; ``row_id`` carries the file order.
Each function below runs one cleaning step or profile over the whole table and returns its
result, so a step can be inspected (and tested) on its own; ``plans.cleaning`` chains the
same operators into the full job.

Every function takes ``(spark, data_dir)``; the ``*_SQL`` constants state the same results
in DuckDB SQL over the Parquet tables and are used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablewash.functions.text import nan_to_null
from tablewash.operators import aggregate, impute, matching, profile, relational, text
from tablewash.plans.clean_catalog import _histogram_sql
from tablewash.plans.sql_snippets import (
    canonical_set_sql,
    canonical_string_sql,
    nan_null_sql,
    normalized_name_sql,
    parse_date_sql,
)
from tablewash.sources.tables import read_table, terms_for_role

# Roles of the columns in the raw catalog.
IRRELEVANT = (
    "movie_link", "movie_info", "critics_consensus", "tomatometer_count",
    "tomatometer_top_critics_count", "tomatometer_fresh_critics_count",
    "tomatometer_rotten_critics_count", "audience_count",
)
CATEGORICAL = ("content_rating", "tomatometer_status", "audience_status")
MULTI_VALUED = ("directors", "genres", "authors", "actors", "production_company")
RATINGS = ("tomatometer_rating", "audience_rating")
DATES = ("original_release_date", "streaming_release_date")
DUPLICATE_KEY = ("movie_title", "original_release_date", "directors")
COUNTS = (
    "audience_count", "tomatometer_count", "tomatometer_fresh_critics_count",
    "tomatometer_rotten_critics_count", "tomatometer_top_critics_count",
)
NUMERIC_SUMMARY_COLUMNS = ("runtime", "tomatometer_rating", "audience_rating") + COUNTS
STOP_TERM_ROLE = "company_stop_term"
TOP_K = 15


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_records")


def terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cleaning_terms")


def stop_terms(spark: SparkSession, data_dir: str) -> list[str]:
    return terms_for_role(terms(spark, data_dir), STOP_TERM_ROLE)


# ----------------------------------------------------------------------------- profiles


def content_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per raw content rating label, exact text."""
    return aggregate.value_counts(records(spark, data_dir), "content_rating", "content_rating")


CONTENT_RATING_COUNTS_SQL = (
    "SELECT content_rating, count(*) AS movie_count FROM movie_records WHERE content_rating IS NOT NULL GROUP BY 1"
)


def median_runtime_by_content_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median runtime per raw content rating label."""
    return aggregate.group_median(records(spark, data_dir), ["content_rating"], "runtime", "median_runtime")


MEDIAN_RUNTIME_BY_CONTENT_RATING_SQL = (
    f"SELECT content_rating, quantile_cont({nan_null_sql('runtime')}, 0.5)::DOUBLE AS median_runtime "
    "FROM movie_records WHERE content_rating IS NOT NULL GROUP BY 1"
)


def runtime_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty equal-width bins of runtime, outliers included."""
    return aggregate.histogram(spark, records(spark, data_dir), "runtime", 20)


RUNTIME_HISTOGRAM_SQL = _histogram_sql("movie_records", "runtime")


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column count of the raw catalog."""
    return profile.table_shape(records(spark, data_dir))


TABLE_SHAPE_SQL = (
    "SELECT count(*) AS row_count, (SELECT count(*) FROM information_schema.columns "
    "WHERE table_name = 'movie_records')::INTEGER AS column_count FROM movie_records"
)


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name, type and present-value count of every column."""
    return profile.schema_profile(records(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (null, or NaN for doubles) per column."""
    return profile.null_profile(records(spark, data_dir))


# The stored columns of the raw catalog, in table order, with their Spark SQL types.
RAW_SCHEMA = (
    ("row_id", "bigint"), ("movie_link", "string"), ("movie_title", "string"), ("movie_info", "string"),
    ("critics_consensus", "string"), ("content_rating", "string"), ("genres", "string"), ("directors", "string"),
    ("authors", "string"), ("actors", "string"), ("original_release_date", "string"),
    ("streaming_release_date", "string"), ("runtime", "double"), ("production_company", "string"),
    ("tomatometer_status", "string"), ("tomatometer_rating", "double"), ("tomatometer_count", "bigint"),
    ("audience_status", "string"), ("audience_rating", "double"), ("audience_count", "bigint"),
    ("tomatometer_top_critics_count", "bigint"), ("tomatometer_fresh_critics_count", "bigint"),
    ("tomatometer_rotten_critics_count", "bigint"),
)


def _missing_sql(name: str, type_name: str) -> str:
    nan = f" OR isnan({name})" if type_name == "double" else ""
    return f"count(*) FILTER (WHERE {name} IS NULL{nan})"


NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS column_name, {_missing_sql(n, t)}::BIGINT AS null_count FROM movie_records" for n, t in RAW_SCHEMA
)

# Positions and types come from the catalog of the database, counts from the table itself.
SCHEMA_PROFILE_SQL = f"""
WITH present AS (
  {" UNION ALL ".join(f"SELECT '{n}' AS column_name, (count(*) - {_missing_sql(n, t)})::BIGINT AS non_null_count FROM movie_records" for n, t in RAW_SCHEMA)}
)
SELECT c.ordinal_position::INTEGER AS position, c.column_name,
       CASE c.data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' END AS data_type,
       p.non_null_count
FROM information_schema.columns c JOIN present p ON p.column_name = c.column_name
WHERE c.table_name = 'movie_records'
"""


def distinct_company_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct raw studio names."""
    return profile.distinct_count(records(spark, data_dir), "production_company", "distinct_companies")


DISTINCT_COMPANY_COUNT_SQL = "SELECT count(DISTINCT production_company) AS distinct_companies FROM movie_records"


def approx_distinct_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct raw studio names (HyperLogLog++, 1% standard error)."""
    return profile.distinct_count(records(spark, data_dir), "production_company", "approx_distinct_companies", approx=True)


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per numeric column."""
    return profile.numeric_summary(records(spark, data_dir), NUMERIC_SUMMARY_COLUMNS)


NUMERIC_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, "
    "quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max "
    f"FROM (SELECT {nan_null_sql(f'{c}::DOUBLE')} AS v FROM movie_records)"
    for c in NUMERIC_SUMMARY_COLUMNS
)


def approx_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric summary with sketched quartiles, for tables too large for exact ones."""
    summary = profile.numeric_summary(records(spark, data_dir), NUMERIC_SUMMARY_COLUMNS, approx=True)
    return summary.drop("stddev")


def most_reviewed_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 rows with the most audience ratings, ties by file order."""
    rows = records(spark, data_dir).filter(F.col("audience_count").isNotNull())
    top = relational.top_k(rows, [F.col("audience_count").desc(), F.col("row_id").asc()], TOP_K)
    return top.select("row_id", "movie_title", "audience_count")


MOST_REVIEWED_MOVIES_SQL = (
    "SELECT row_id, movie_title, audience_count FROM movie_records WHERE audience_count IS NOT NULL "
    f"ORDER BY audience_count DESC, row_id LIMIT {TOP_K}"
)


# ----------------------------------------------------------------------------- dates


def fill_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both release dates parsed, with missing or unparseable ones set to 1900-01-01."""
    return impute.fill_dates(records(spark, data_dir), DATES).select("row_id", *DATES)


FILL_RELEASE_DATES_SQL = "SELECT row_id, " + ", ".join(
    f"coalesce({parse_date_sql(c)}, DATE '1900-01-01') AS {c}" for c in DATES
) + " FROM movie_records"


def parse_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both release dates parsed; what does not parse becomes null."""
    return impute.parse_dates(records(spark, data_dir), DATES).select("row_id", *DATES)


PARSE_RELEASE_DATES_SQL = "SELECT row_id, " + ", ".join(f"{parse_date_sql(c)} AS {c}" for c in DATES) + " FROM movie_records"


def extract_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar year of the original release date; null when it does not parse."""
    out = impute.extract_year(records(spark, data_dir), "original_release_date", "release_year")
    return out.select("row_id", F.col("release_year").cast("int").alias("release_year"))


EXTRACT_RELEASE_YEAR_SQL = (
    f"SELECT row_id, year({parse_date_sql('original_release_date')})::INTEGER AS release_year FROM movie_records"
)


def date_fill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentinel dates created against null dates before filling, with an OK/error status."""
    return profile.fill_audit(records(spark, data_dir), DATES)


DATE_FILL_AUDIT_SQL = f"""
SELECT null_cells, sentinel_cells,
       CASE WHEN null_cells = sentinel_cells THEN 'OK' ELSE 'Fill data error: ' || sentinel_cells || ' != ' || null_cells END AS status
FROM (SELECT
  (count(*) FILTER (WHERE original_release_date IS NULL) + count(*) FILTER (WHERE streaming_release_date IS NULL))::BIGINT AS null_cells,
  (count(*) FILTER (WHERE coalesce({parse_date_sql('original_release_date')}, DATE '1900-01-01') = DATE '1900-01-01')
   + count(*) FILTER (WHERE coalesce({parse_date_sql('streaming_release_date')}, DATE '1900-01-01') = DATE '1900-01-01'))::BIGINT AS sentinel_cells
FROM movie_records)
"""


# ----------------------------------------------------------------------------- imputation


def genre_set_key(genres_col: str = "genres"):
    """The genre-set group key: lowercase genres (null as 'nr'), canonical set as text."""
    return text.canonical_string(F.coalesce(F.lower(F.col(genres_col)), F.lit("nr")))


_GENRE_SET_SQL = canonical_string_sql("coalesce(lower(genres), 'nr')")


def impute_ratings_row_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """A missing rating takes the row's other rating."""
    return impute.impute_row_mean(records(spark, data_dir), RATINGS).select("row_id", *RATINGS)


IMPUTE_RATINGS_ROW_MEAN_SQL = f"""
SELECT row_id, coalesce(t, a) AS tomatometer_rating, coalesce(a, t) AS audience_rating
FROM (SELECT row_id, {nan_null_sql('tomatometer_rating')} AS t, {nan_null_sql('audience_rating')} AS a FROM movie_records)
"""


def impute_ratings_genre_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing ratings filled with the exact median of the same genre set."""
    keyed = records(spark, data_dir).withColumn("genre_set", genre_set_key())
    return impute.impute_group_median(keyed, RATINGS, "genre_set").select("row_id", "genre_set", *RATINGS)


IMPUTE_RATINGS_GENRE_MEDIAN_SQL = f"""
WITH k AS (SELECT row_id, {_GENRE_SET_SQL} AS genre_set,
                  {nan_null_sql('tomatometer_rating')} AS t, {nan_null_sql('audience_rating')} AS a FROM movie_records),
m AS (SELECT genre_set, quantile_cont(t, 0.5) AS mt, quantile_cont(a, 0.5) AS ma FROM k GROUP BY 1)
SELECT row_id, k.genre_set, coalesce(t, mt)::DOUBLE AS tomatometer_rating, coalesce(a, ma)::DOUBLE AS audience_rating
FROM k JOIN m ON k.genre_set = m.genre_set
"""


def impute_ratings_global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing ratings filled with the mean of the whole column."""
    return impute.impute_global_mean(records(spark, data_dir), RATINGS).select("row_id", *RATINGS)


IMPUTE_RATINGS_GLOBAL_MEAN_SQL = f"""
WITH k AS (SELECT row_id, {nan_null_sql('tomatometer_rating')} AS t, {nan_null_sql('audience_rating')} AS a FROM movie_records)
SELECT row_id, coalesce(t, (SELECT avg(t) FROM k)) AS tomatometer_rating, coalesce(a, (SELECT avg(a) FROM k)) AS audience_rating FROM k
"""


def rating_imputation_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings filled by row mean, then genre-set median, then column mean."""
    keyed = records(spark, data_dir).withColumn("_genre_set", genre_set_key())
    return impute.impute_cascade(keyed, RATINGS, "_genre_set").select("row_id", *RATINGS)


RATING_IMPUTATION_CASCADE_SQL = f"""
WITH s1 AS (SELECT row_id, {_GENRE_SET_SQL} AS g,
                   coalesce({nan_null_sql('tomatometer_rating')}, {nan_null_sql('audience_rating')}) AS t,
                   coalesce({nan_null_sql('audience_rating')}, {nan_null_sql('tomatometer_rating')}) AS a FROM movie_records),
m AS (SELECT g, quantile_cont(t, 0.5) AS mt, quantile_cont(a, 0.5) AS ma FROM s1 GROUP BY 1),
s2 AS (SELECT row_id, coalesce(t, mt) AS t, coalesce(a, ma) AS a FROM s1 JOIN m USING (g))
SELECT row_id, coalesce(t, (SELECT avg(t) FROM s2))::DOUBLE AS tomatometer_rating,
       coalesce(a, (SELECT avg(a) FROM s2))::DOUBLE AS audience_rating FROM s2
"""


def genre_set_rating_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median of each rating per genre set: the statistic behind median imputation."""
    keyed = records(spark, data_dir).select(
        genre_set_key().alias("genre_set"), *[nan_to_null(c).alias(c) for c in RATINGS]
    )
    return keyed.groupBy("genre_set").agg(
        F.count(F.lit(1)).alias("movie_count"),
        *[F.median(c).cast("double").alias(f"median_{c}") for c in RATINGS],
    )


GENRE_SET_RATING_MEDIANS_SQL = f"""
SELECT genre_set, count(*) AS movie_count, quantile_cont(t, 0.5)::DOUBLE AS median_tomatometer_rating,
       quantile_cont(a, 0.5)::DOUBLE AS median_audience_rating
FROM (SELECT {_GENRE_SET_SQL} AS genre_set, {nan_null_sql('tomatometer_rating')} AS t, {nan_null_sql('audience_rating')} AS a
      FROM movie_records) GROUP BY 1
"""


def rating_imputation_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each way of filling a missing rating misses the ratings that are known.

    Judged on the first row of each movie, as cleaning keeps it.
    """
    titled = relational.require_not_null(records(spark, data_dir), ["movie_title"])
    movies = relational.dedup_keep_first(titled, DUPLICATE_KEY, ["row_id"]).withColumn("genre_set", genre_set_key())
    errors = impute.imputation_errors(movies, RATINGS, "genre_set")
    way = F.when(F.col("way") == "group", "genre").otherwise(F.col("way"))
    return errors.select(F.col("column_name").alias("rating_column"), way.alias("way"), F.col("filled").alias("filled_count"), "mean_abs_error")


RATING_IMPUTATION_ERROR_SQL = f"""
WITH movies AS (
  SELECT row_id, {_GENRE_SET_SQL} AS g, {nan_null_sql('tomatometer_rating')} AS t, {nan_null_sql('audience_rating')} AS a
  FROM movie_records WHERE movie_title IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY movie_title, original_release_date, directors ORDER BY row_id) = 1
), cells AS (
  SELECT row_id, g, 'tomatometer_rating' AS rating_column, t AS v, a AS other FROM movies
  UNION ALL SELECT row_id, g, 'audience_rating', a, t FROM movies
), ways AS (
  SELECT rating_column, 'row' AS way, v, other AS fill FROM cells
  UNION ALL
  SELECT x.rating_column, 'genre', any_value(x.v), quantile_cont(y.v, 0.5)
  FROM cells x LEFT JOIN cells y ON x.rating_column = y.rating_column AND x.g = y.g AND x.row_id <> y.row_id
  GROUP BY x.rating_column, x.row_id
  UNION ALL
  SELECT rating_column, 'mean', v, (sum(v) OVER c - v) / nullif(count(v) OVER c - 1, 0) FROM cells WINDOW c AS (PARTITION BY rating_column)
)
SELECT rating_column, way, count(v - fill) AS filled_count, avg(abs(v - fill)) AS mean_abs_error FROM ways GROUP BY ALL
"""


# ----------------------------------------------------------------------------- rows and columns


def dedup_keep_first_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """First row of each (title, original date, directors) key in file order."""
    first = relational.dedup_keep_first(records(spark, data_dir), DUPLICATE_KEY, ["row_id"])
    return first.select("row_id", *DUPLICATE_KEY)


DEDUP_KEEP_FIRST_MOVIE_SQL = (
    "SELECT min(row_id) AS row_id, movie_title, original_release_date, directors FROM movie_records GROUP BY ALL"
)


def drop_irrelevant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw catalog without the link, free-text and count columns."""
    return relational.drop_columns(records(spark, data_dir), IRRELEVANT)


DROP_IRRELEVANT_COLUMNS_SQL = (
    "SELECT row_id, movie_title, content_rating, genres, directors, authors, actors, original_release_date, "
    "streaming_release_date, runtime, production_company, tomatometer_status, tomatometer_rating, audience_status, "
    "audience_rating FROM movie_records"
)


def select_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """``row_id`` and every text column, in table order."""
    return relational.select_by_type(records(spark, data_dir), [StringType], keep=["row_id"])


_TEXT_COLUMNS = (
    "movie_link", "movie_title", "movie_info", "critics_consensus", "content_rating", "genres", "directors", "authors",
    "actors", "original_release_date", "streaming_release_date", "production_company", "tomatometer_status",
    "audience_status",
)
SELECT_TEXT_COLUMNS_SQL = f"SELECT row_id, {', '.join(_TEXT_COLUMNS)} FROM movie_records"


def drop_untitled_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that have a title (empty or blank titles are kept)."""
    return relational.require_not_null(records(spark, data_dir), ["movie_title"]).select("row_id", "movie_title")


DROP_UNTITLED_MOVIES_SQL = "SELECT row_id, movie_title FROM movie_records WHERE movie_title IS NOT NULL"


def lowercase_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text column lowercased, titles included."""
    texts = relational.select_by_type(records(spark, data_dir), [StringType], keep=["row_id"])
    return text.lowercase_strings(texts)


LOWERCASE_TEXT_COLUMNS_SQL = f"SELECT row_id, {', '.join(f'lower({c}) AS {c}' for c in _TEXT_COLUMNS)} FROM movie_records"


def split_multivalued_to_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five multi-valued columns as sorted sets of distinct stripped elements."""
    return text.split_to_set(records(spark, data_dir), MULTI_VALUED).select("row_id", *MULTI_VALUED)


SPLIT_MULTIVALUED_TO_SETS_SQL = f"SELECT row_id, {', '.join(f'{canonical_set_sql(c)} AS {c}' for c in MULTI_VALUED)} FROM movie_records"


def serialize_value_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five multi-valued columns as canonical ``', '``-joined strings."""
    sets = text.split_to_set(records(spark, data_dir), MULTI_VALUED)
    return text.set_to_string(sets, MULTI_VALUED).select("row_id", *MULTI_VALUED)


SERIALIZE_VALUE_SETS_SQL = f"SELECT row_id, {', '.join(f'{canonical_string_sql(c)} AS {c}' for c in MULTI_VALUED)} FROM movie_records"


def fill_missing_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing people, genre and studio cells as 'nr'; missing runtime as 0."""
    fills = {c: "nr" for c in MULTI_VALUED}
    fills["runtime"] = 0.0
    return impute.fill_constant(records(spark, data_dir), fills).select("row_id", *MULTI_VALUED, "runtime")


FILL_MISSING_DEFAULTS_SQL = (
    "SELECT row_id, " + ", ".join(f"coalesce({c}, 'nr') AS {c}" for c in MULTI_VALUED)
    + f", coalesce({nan_null_sql('runtime')}, 0.0) AS runtime FROM movie_records"
)


def prepare_category_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three category columns lowercased, with 'nr' for missing values."""
    return impute.prepare_categories(records(spark, data_dir), CATEGORICAL).select("row_id", *CATEGORICAL)


_CATEGORIES_OR_NR_SQL = ", ".join(f"coalesce(lower({c}), 'nr') AS {c}" for c in CATEGORICAL)
PREPARE_CATEGORY_COLUMNS_SQL = f"SELECT row_id, {_CATEGORIES_OR_NR_SQL} FROM movie_records"


def cast_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runtime, ratings and counts as doubles; NaN becomes null."""
    cols = ("runtime",) + RATINGS + COUNTS
    return impute.cast_columns(records(spark, data_dir), {c: "double" for c in cols}).select("row_id", *cols)


CAST_NUMERIC_COLUMNS_SQL = "SELECT row_id, " + ", ".join(
    f"{nan_null_sql(f'{c}::DOUBLE')} AS {c}" for c in ("runtime",) + RATINGS + COUNTS
) + " FROM movie_records"


# ----------------------------------------------------------------------------- names and vocabularies


def normalized_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = records(spark, data_dir)
    return text.normalize_names(rows, "production_company", stop_terms(spark, data_dir), out="company_norm")


def normalize_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Studio names lowercased, without stop words or punctuation, single-spaced."""
    return normalized_companies(spark, data_dir).select("row_id", "production_company", "company_norm")


_NORMALIZED_COMPANIES_SQL = f"""
SELECT row_id, production_company, {normalized_name_sql("production_company", "s.terms")} AS company_norm
FROM movie_records, (SELECT coalesce(list(term) FILTER (WHERE term <> ''), []) AS terms
                     FROM cleaning_terms WHERE role = '{STOP_TERM_ROLE}') s
"""
NORMALIZE_COMPANY_NAMES_SQL = _NORMALIZED_COMPANIES_SQL


def movies_per_normalized_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per normalised studio name, before fuzzy resolution."""
    return aggregate.value_counts(normalized_companies(spark, data_dir), "company_norm", "company_norm")


MOVIES_PER_NORMALIZED_COMPANY_SQL = f"""
SELECT company_norm, count(*) AS movie_count FROM ({_NORMALIZED_COMPANIES_SQL})
WHERE company_norm IS NOT NULL GROUP BY company_norm
"""


def similar_company_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best five rows by token-sorted similarity (at least 85) for every normalised name."""
    names = normalized_companies(spark, data_dir)
    return matching.similarity_join(names, "company_norm", "row_id", threshold=85.0, k=5)


def canonicalize_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each normalised name replaced by the most frequent spelling among its five best rows."""
    names = normalized_companies(spark, data_dir)
    resolved = matching.canonicalize_names(names, "company_norm", "row_id", 85.0, 5, out="canonical_company")
    return resolved.select("row_id", "company_norm", "canonical_company")


def _match_category(spark: SparkSession, data_dir: str, col: str) -> DataFrame:
    vocabulary = terms(spark, data_dir).filter(F.col("role") == col)
    prepared = records(spark, data_dir).select("row_id", F.col(col).alias(f"{col}_raw"), F.col(col))
    prepared = impute.prepare_categories(prepared, [col])
    return matching.match_term_table(prepared, col, vocabulary, 80.0, "nr", score_col="score").select(
        "row_id", f"{col}_raw", col, "score"
    )


def match_content_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each content rating (lowercased, 'nr' when missing) mapped to its vocabulary."""
    return _match_category(spark, data_dir, "content_rating")


def content_rating_ignoring_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw content rating and its vocabulary entry by letters and digits alone."""
    rows = records(spark, data_dir).select("row_id", "content_rating")
    vocabulary = terms(spark, data_dir).filter("role = 'content_rating'")
    return matching.match_ignoring_punctuation(rows, "content_rating", vocabulary, "matched_rating")


def match_tomatometer_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each critics' status (lowercased, 'nr' when missing) mapped to its vocabulary."""
    return _match_category(spark, data_dir, "tomatometer_status")


def match_audience_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each audience status (lowercased, 'nr' when missing) mapped to its vocabulary."""
    return _match_category(spark, data_dir, "audience_status")


def company_resolution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct studio names raw, after normalisation and after the fuzzy vote."""
    names = normalized_companies(spark, data_dir)
    resolved = matching.canonicalize_names(names, "company_norm", "row_id", 85.0, 5, out="canonical_company")
    return resolved.agg(
        F.count_distinct("production_company").alias("distinct_raw"),
        F.count_distinct("company_norm").alias("distinct_normalized"),
        F.count_distinct("canonical_company").alias("distinct_resolved"),
        F.count_if(F.col("company_norm") != F.col("canonical_company")).alias("rows_renamed"),
    )
