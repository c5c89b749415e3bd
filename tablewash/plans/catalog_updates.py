"""Growing a published catalog: new movies are cleaned and appended; what is there stays as it is.

An update reads the catalog's key columns to see which movies are new, and writes only those. Their
missing ratings are filled from the ratings of the whole catalog, old and new. These are kept as
counts of each value per genre set, which can be added up, so the catalog isn't read for them again.
Their studio names are resolved together with all names so far, which an index keeps.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.functions.text import parse_ymd_date
from tablewash.operators import impute, text
from tablewash.operators.name_index import NameIndex
from tablewash.plans.cleaning import MOVIE_SPEC, CleaningSpec, clean_table
from tablewash.plans.deliveries import LANDING_ORDER, deliveries, delivery_records
from tablewash.plans.sql_snippets import canonical_string_sql, nan_null_sql, parse_date_sql
from tablewash.session import materialize, scratch_path
from tablewash.sources.deliveries import typed_catalog_records
from tablewash.sources.tables import read_table


@dataclass(frozen=True)
class GrowingCatalog:
    """A published catalog and, in ``folder``, all that updates add to it.

    ``appended/`` holds the new movies, in the columns of ``published``, ``rating_counts/`` the
    ratings of all movies (``impute.count_values``) and ``names/`` their studios (``NameIndex``).
    Each update adds files to all three, the movies first; if one dies in between, ``start`` a new
    folder with ``movies()`` as the catalog.
    """

    published: DataFrame
    folder: str
    spec: CleaningSpec = MOVIE_SPEC

    def start(self) -> GrowingCatalog:
        """Set up an empty ``folder``: no movies appended yet, and the published ones counted and indexed."""
        spec = self.spec
        self.published.limit(0).write.parquet(f"{self.folder}/appended")
        self._count(self.published, "errorifexists")
        names = NameIndex.empty(self.published.sparkSession, spec.entity_threshold, spec.entity_candidates)
        names.add(self.published, spec.entity, "row_id").write(f"{self.folder}/names")
        return self

    def _count(self, movies: DataFrame, mode: str) -> None:
        counts = impute.count_values(movies, self.spec.ratings, self.spec.rating_group)
        counts.write.mode(mode).parquet(f"{self.folder}/rating_counts")

    def movies(self) -> DataFrame:
        """The catalog as it is now."""
        return self.published.unionByName(self.published.sparkSession.read.parquet(f"{self.folder}/appended"))

    def rating_counts(self) -> DataFrame:
        return self.published.sparkSession.read.parquet(f"{self.folder}/rating_counts")

    def names(self) -> NameIndex:
        spec = self.spec
        return NameIndex.read(self.published.sparkSession, f"{self.folder}/names", spec.entity_threshold, spec.entity_candidates)

    def append(self, raw: DataFrame, terms: DataFrame) -> DataFrame:
        """Append the movies of ``raw`` that the catalog lacks, and return them with their raw row ids.

        Movies are the same when their cleaned title, release date and directors are. Of several rows
        of a new movie, the first in the order of ``row_id`` counts. The appended rows get ids after
        the catalog's last one.
        """
        spec, key = self.spec, list(self.spec.duplicate_key)
        found = raw.dropna(subset=list(spec.required)).select(spec.order_by, *clean_movie_key(spec))
        new = found.groupBy(*key).agg(F.min(spec.order_by).alias(spec.order_by)).join(self.movies(), key, "left_anti")
        last = self.movies().agg(F.coalesce(F.max("row_id"), F.lit(0))).first()[0]
        numbered = new.select(spec.order_by).orderBy(spec.order_by).withColumn("_id", F.monotonically_increasing_id() + last + 1)
        new = materialize(numbered, "new-movies")
        # The cleaning looks for repeats once more, on raw text, and finds none.
        chosen = raw.join(new, spec.order_by).drop(spec.order_by)
        cleaned = clean_table(chosen, replace(spec, order_by="_id"), terms, self.rating_counts(), self.names())
        rows = materialize(cleaned.table, "cleaned-movies")

        rows.withColumnRenamed("_id", "row_id").select(*self.published.columns).write.mode("append").parquet(f"{self.folder}/appended")
        self._count(rows, "append")
        cleaned.names.write(f"{self.folder}/names")
        return rows.join(new, "_id").drop("_id")


def clean_movie_key(spec: CleaningSpec = MOVIE_SPEC) -> list:
    """The cleaned columns by which movies are told apart: title, release date and directors."""
    title, date, directors = spec.duplicate_key
    return [
        F.lower(title).alias(title),
        F.coalesce(parse_ymd_date(date), F.lit(spec.date_sentinel).cast("date")).alias(date),
        text.canonical_string(F.lower(F.coalesce(directors, F.lit(spec.fill_text))), spec.delimiters).alias(directors),
    ]


def catalog_append_with_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the raw catalog's new movies to the published one, ratings filled from both together.

    Returns the new movies; ``row_id`` is their place in the raw catalog.
    """
    catalog = GrowingCatalog(read_table(spark, data_dir, "published_catalog"), scratch_path(spark, "catalog_append")).start()
    new = catalog.append(read_table(spark, data_dir, "movie_records"), read_table(spark, data_dir, "cleaning_terms"))
    return new.select("row_id", "movie_title", "original_release_date", "directors", "genres", *MOVIE_SPEC.ratings)


_RATING_COLUMNS = ("tomatometer_rating", "audience_rating")
_OTHER = dict(zip(_RATING_COLUMNS, reversed(_RATING_COLUMNS)))
CATALOG_APPEND_WITH_RATINGS_SQL = f"""
WITH clean AS (
  SELECT row_id, lower(movie_title) AS movie_title,
         coalesce({parse_date_sql('original_release_date')}, DATE '1900-01-01') AS original_release_date,
         {canonical_string_sql("lower(coalesce(directors, 'nr'))")} AS directors,
         {canonical_string_sql("lower(coalesce(genres, 'nr'))")} AS genres,
         {', '.join(f"coalesce({nan_null_sql(c)}, {nan_null_sql(_OTHER[c])}) AS {c}" for c in _RATING_COLUMNS)}
  FROM movie_records WHERE movie_title IS NOT NULL
), new AS (
  SELECT DISTINCT ON (movie_title, original_release_date, directors) * FROM clean
  ANTI JOIN published_catalog USING (movie_title, original_release_date, directors)
  ORDER BY row_id
), both_tables AS (
  SELECT genres, {', '.join(_RATING_COLUMNS)} FROM new
  UNION ALL SELECT genres, {', '.join(nan_null_sql(c) for c in _RATING_COLUMNS)} FROM published_catalog
), medians AS (
  SELECT genres, {', '.join(f"quantile_cont({c}, 0.5) AS m_{c}" for c in _RATING_COLUMNS)} FROM both_tables GROUP BY 1
), means AS (
  SELECT {', '.join(f"avg(coalesce({c}, m_{c})) AS a_{c}" for c in _RATING_COLUMNS)} FROM both_tables JOIN medians USING (genres)
)
SELECT row_id, movie_title, original_release_date, directors, genres,
       {', '.join(f"coalesce({c}, m_{c}, a_{c})::DOUBLE AS {c}" for c in _RATING_COLUMNS)}
FROM new JOIN medians USING (genres), means
"""


def catalog_update_from_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the delivered movies that the published catalog lacks, and return them.

    Of several records of a new movie the first to land counts.
    """
    catalog = GrowingCatalog(
        read_table(spark, data_dir, "published_catalog"), scratch_path(spark, "catalog_update"), replace(MOVIE_SPEC, order_by="landed")
    ).start()
    records = delivery_records(deliveries(spark, data_dir), keep=("file_id", "received_at"))
    raw = typed_catalog_records(records, keep=LANDING_ORDER).withColumn("landed", F.struct(*LANDING_ORDER)).drop(*LANDING_ORDER)
    new = catalog.append(materialize(raw, "delivered"), read_table(spark, data_dir, "cleaning_terms"))
    return new.select("landed.file_id", "landed.record_no", *MOVIE_SPEC.duplicate_key)
