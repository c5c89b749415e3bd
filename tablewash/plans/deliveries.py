"""Batch jobs over delivered catalog CSV files (``catalog_files``).

A delivery row holds one whole CSV file. Rows logged twice under one ``file_id`` are the
same delivery and are parsed once; a redelivery under a new ``file_id`` is parsed again.
Records are ordered by landing: ``received_at``, then ``file_id``, then ``record_no``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewash.operators import relational
from tablewash.session import materialize, scratch_path
from tablewash.sources.csv_records import ENDS_QUOTED, csv_records
from tablewash.sources.deliveries import (
    CATALOG_COLUMNS,
    catalog_values,
    malformed_records,
    parse_delivery_records,
    record_fields,
    typed_catalog_records,
)
from tablewash.sources.tables import read_table

MOVIE_KEY = ("movie_title", "original_release_date", "directors")
LANDING_ORDER = ("received_at", "file_id", "record_no")
# So many ids with a path each are some 100 MB; a longer list is joined by a shuffle.
BROADCAST_IDS = 500_000


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per delivery: copies logged twice under a ``file_id`` are dropped.

    A first look at the id column alone lists the repeated ids, each with the place of the row to
    keep. With that list the bodies are read once, and stay where they are.
    """
    logged = read_table(spark, data_dir, "catalog_files")
    place = F.struct(F.col("_metadata.file_path").alias("path"), F.col("_metadata.row_index").alias("row"))
    places = logged.select(F.col("file_id").alias("_repeated"), place.alias("_place"))
    kept = places.groupBy("_repeated").agg(F.min("_place").alias("_kept"), F.count("*").alias("_n")).filter("_n > 1").drop("_n")
    kept = materialize(kept, "repeated_ids")
    if kept.count() <= BROADCAST_IDS:
        kept = F.broadcast(kept)
    once = logged.withColumn("_place", place).join(kept, F.col("file_id").eqNullSafe(F.col("_repeated")), "left")
    return once.filter("_kept IS NULL OR _place = _kept").select(*logged.columns)


def delivery_records(files: DataFrame, keep=("file_id",)) -> DataFrame:
    """Every data record of the deliveries, with its field count (see ``sources.deliveries``)."""
    return parse_delivery_records(files, keep=keep)


def write_ingested(records: DataFrame, path: str, keep=("file_id", "record_no")) -> str:
    """Write parsed records as one table partitioned by ``well_formed``, in a single pass.

    ``well_formed=true`` holds the typed catalog rows; ``well_formed=false`` is the
    quarantine, with the record's field count and raw text. One write serves both, so each
    body is parsed once.
    """
    n_cols = len(CATALOG_COLUMNS)
    well_formed = F.col("n_fields") == F.lit(n_cols)
    out = records.select(
        *keep,
        *catalog_values(),
        "n_fields",
        F.when(~well_formed, F.col("record")).alias("raw_record"),
        well_formed.alias("well_formed"),
    )
    out.write.mode("errorifexists").partitionBy("well_formed").parquet(path)
    return path


def read_ingested(spark: SparkSession, path: str, well_formed: bool = True) -> DataFrame:
    """The parsed rows (or, with ``well_formed=False``, the quarantined records) of a table."""
    table = spark.read.parquet(path).filter(F.col("well_formed").cast("boolean") == F.lit(well_formed))
    if well_formed:
        return table.select("file_id", "record_no", *[name for name, _ in CATALOG_COLUMNS])
    return table.select("file_id", "record_no", "n_fields", "raw_record")


def catalog_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered file parsed into typed catalog rows; malformed records quarantined.

    The rows are written as a table (with the quarantine beside them) and read back.
    """
    path = scratch_path(spark, "catalog_ingest")
    write_ingested(delivery_records(deliveries(spark, data_dir)), path)
    return read_ingested(spark, path)


def well_formed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed catalog rows of all deliveries, with their landing order columns."""
    records = delivery_records(deliveries(spark, data_dir), keep=("file_id", "received_at"))
    return typed_catalog_records(records, keep=("file_id", "received_at", "record_no"))


def catalog_files_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first record of each movie key across all deliveries, in landing order."""
    rows = well_formed_records(spark, data_dir).select(*LANDING_ORDER, *MOVIE_KEY)
    first = relational.dedup_keep_first(rows, MOVIE_KEY, LANDING_ORDER)
    return first.select("file_id", "record_no", *MOVIE_KEY)


def quarantined_catalog_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of all deliveries set aside because their field count is wrong.

    One row per malformed record with its delivery, 1-based record number, field count and
    raw text, so a supplier can be sent exactly what to fix.
    """
    files = deliveries(spark, data_dir)
    records = delivery_records(files, keep=("file_id", "file_name"))
    return malformed_records(records, keep=("file_id", "file_name", "record_no"))


def movie_versions(records: DataFrame) -> DataFrame:
    """Every state that a delivered movie has been in, and from when to when it held.

    ``records`` are typed catalog records with ``LANDING_ORDER``. A record that says the same as the
    one before it, in all columns, is no new version. Only a digest of the columns is compared, and
    repeats within a day go first, so that a movie that is delivered all the time isn't left to one
    task with all its records.
    """
    # Unlike text joined from the columns, JSON tells a null from an empty cell; -0.0 equals 0.0.
    values = [(F.col(c) + 0.0 if t == "double" else F.col(c)).alias(c) for c, t in CATALOG_COLUMNS]
    state = F.sha2(F.to_json(F.struct(*values)), 256).alias("_state")
    shown = ("runtime", "tomatometer_rating", "audience_rating", "audience_count")
    states = records.filter("movie_title IS NOT NULL").select(*LANDING_ORDER, *MOVIE_KEY, *shown, state, F.to_date("received_at").alias("_day"))
    for keys in ([*MOVIE_KEY, "_day"], MOVIE_KEY):
        earlier = F.lag("_state").over(Window.partitionBy(*keys).orderBy(*LANDING_ORDER))
        states = states.withColumn("_earlier", earlier).filter("_earlier IS NULL OR _earlier <> _state")
    in_order = Window.partitionBy(*MOVIE_KEY).orderBy(*LANDING_ORDER)
    return states.select(
        "file_id", "record_no", *MOVIE_KEY,
        F.row_number().over(in_order).cast("bigint").alias("version"),
        F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(in_order).alias("valid_to"),
        *shown,
    )


def delivered_movie_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version history of every delivered movie; the version without an end is the current one."""
    return movie_versions(well_formed_records(spark, data_dir))


def write_consolidated_csv(records: DataFrame, path: str) -> str:
    """Write delivered records, in landing order, as one headed CSV file in the folder ``path``.

    A single file has a single writer; its task sorts the records on disk. Records go out as they
    came, but for a quote that was never closed, which would swallow those after it.
    """
    closed = F.when(F.col("record").rlike(ENDS_QUOTED), F.concat("record", F.lit('"'))).otherwise(F.col("record"))
    header = records.sparkSession.range(1).select(
        *[F.lit(None).cast(t).alias(c) for c, t in records.dtypes if c in LANDING_ORDER], F.lit(",".join(name for name, _ in CATALOG_COLUMNS)).alias("value")
    )
    lines = header.unionByName(records.select(*LANDING_ORDER, closed.alias("value")))
    # The header has no landing time, and nulls sort first.
    lines.repartition(1).sortWithinPartitions(*LANDING_ORDER).select("value").write.option("lineSep", "\n").text(path)
    return path


def consolidated_catalog_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """All deliveries as one large CSV file in landing order, and the catalog loaded from it.

    Short records are kept, their last columns null; those with too many fields are left out.
    ``position`` is a record's place in the file, from 1.
    """
    records = delivery_records(deliveries(spark, data_dir), keep=("file_id", "received_at"))
    path = write_consolidated_csv(records.filter(F.col("n_fields") <= len(CATALOG_COLUMNS)), scratch_path(spark, "consolidated_csv"))
    names = F.array(*[F.lit(name) for name, _ in CATALOG_COLUMNS])
    loaded = csv_records(spark, path).filter("position > 0")
    return loaded.select("position", names.alias("header"), record_fields(F.col("record")).alias("fields")).select("position", *catalog_values())


def late_catalog_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries that landed after the day they belong to, with how many days late."""
    files = deliveries(spark, data_dir).select("file_id", "file_name", "batch_date", "received_at")
    late = files.withColumn("days_late", F.datediff(F.to_date(F.to_utc_timestamp("received_at", F.current_timezone())), F.col("batch_date")))
    return late.filter(F.col("days_late") > 0)


LATE_CATALOG_DELIVERIES_SQL = """
SELECT file_id, file_name, batch_date, received_at, days_late FROM (
  SELECT DISTINCT ON (file_id) file_id, file_name, batch_date, received_at,
         datediff('day', batch_date, CAST(received_at AT TIME ZONE 'UTC' AS DATE))::INTEGER AS days_late
  FROM catalog_files) WHERE days_late > 0
"""


def redelivered_catalog_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries that repeat an earlier one's name and body under a new ``file_id``.

    ``first_file_id`` is the earliest delivery of that name and body. Bodies are compared by
    their SHA-256, so none of them is shuffled.
    """
    sent = read_table(spark, data_dir, "catalog_files").select(
        "file_id", "file_name", "received_at", F.octet_length("body").cast("bigint").alias("body_bytes"), F.sha2("body", 256).alias("_hash")
    ).dropDuplicates(["file_id"])
    first = sent.groupBy("file_name", "_hash").agg(F.min(F.struct("received_at", "file_id")).alias("_first"), F.count(F.lit(1)).alias("_n"))
    first = first.filter("_n > 1").select("file_name", "_hash", F.col("_first.file_id").alias("first_file_id"))
    return sent.join(first, ["file_name", "_hash"]).filter("file_id <> first_file_id").select(
        "file_id", "first_file_id", "file_name", "received_at", "body_bytes"
    )


REDELIVERED_CATALOG_FILES_SQL = """
SELECT file_id, first_file_id, file_name, received_at, body_bytes FROM (
  SELECT file_id, file_name, received_at, strlen(body) AS body_bytes,
         first_value(file_id) OVER (PARTITION BY file_name, body ORDER BY received_at, file_id) AS first_file_id
  FROM (SELECT DISTINCT ON (file_id) * FROM catalog_files) WHERE file_name IS NOT NULL AND body IS NOT NULL)
WHERE file_id <> first_file_id
"""
