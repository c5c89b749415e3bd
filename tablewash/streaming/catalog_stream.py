"""Structured Streaming over catalog deliveries as they land.

Deliveries arrive as Parquet files of ``catalog_files`` rows (one CSV file per row) in a
landing folder, in ``received_at`` order. Three restartable streams consume them:

* ``ingest_stream``       - parse each delivery into typed catalog rows, appended to a table
  beside a quarantine of malformed records (file sink: exactly once);
* ``first_records_stream`` - keep the first record of each movie key seen so far, appended to a
  table;
* ``batch_date_counts_stream`` - deliveries and well-formed records per batch date, late
  files included, rewritten as a small table on every trigger.

Every stream first drops copies of a delivery logged twice under one ``file_id``. Its state is
one id per delivery, without a time limit: files may be copied or filled in later in any order,
and none of their deliveries may be lost.

Each stream keeps its progress in a checkpoint folder, so a stopped stream resumes where
it stopped: no delivery is lost or parsed twice.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewash.operators import relational
from tablewash.session import scratch_path
from tablewash.sources.deliveries import (
    CATALOG_COLUMNS,
    catalog_values,
    parse_delivery_records,
    typed_catalog_records,
    well_formed_record_count,
)

DELIVERY_SCHEMA = "file_id bigint, file_name string, batch_date date, received_at timestamp, body string"
MOVIE_KEY = ("movie_title", "original_release_date", "directors")
LANDING_ORDER = ("received_at", "file_id", "record_no")


def delivery_stream(
    spark: SparkSession,
    path: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of delivery rows from the Parquet files landing in ``path``."""
    reader = spark.readStream.schema(DELIVERY_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def unique_deliveries(stream: DataFrame) -> DataFrame:
    """Drop copies of a delivery logged twice (same ``file_id``), however far apart they land."""
    return stream.dropDuplicates(["file_id"])


def _start(df_writer, trigger: dict):
    return df_writer.trigger(**trigger).start()


# ----------------------------------------------------------------------------- ingest


def ingest_stream(
    stream: DataFrame,
    table_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append every delivery's records to ``table_path``, partitioned by ``well_formed``.

    ``well_formed=true`` rows are typed catalog rows keyed by ``(file_id, record_no)``;
    ``well_formed=false`` rows are the quarantine (field count and raw record). The file
    sink commits each micro-batch atomically through its metadata log.
    """
    records = parse_delivery_records(unique_deliveries(stream), keep=("file_id",))
    n_cols = len(CATALOG_COLUMNS)
    ok = F.col("n_fields") == F.lit(n_cols)
    out = records.select(
        "file_id",
        "record_no",
        *catalog_values(),
        "n_fields",
        F.when(~ok, F.col("record")).alias("raw_record"),
        ok.alias("well_formed"),
    )
    writer = (
        out.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("well_formed")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, trigger or {"availableNow": True})


def read_ingest_table(spark: SparkSession, table_path: str, well_formed: bool = True) -> DataFrame:
    table = spark.read.parquet(table_path).filter(F.col("well_formed").cast("boolean") == F.lit(well_formed))
    if well_formed:
        return table.select("file_id", "record_no", *[n for n, _ in CATALOG_COLUMNS])
    return table.select("file_id", "record_no", "n_fields", "raw_record")


# ----------------------------------------------------------------------------- running dedup


def first_records_stream(
    stream: DataFrame,
    table_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append the first record of every movie key seen so far to ``table_path``.

    Keys are compared as raw text, null equal to null. Within one trigger the earliest record
    (``received_at``, ``file_id``, ``record_no``) wins, and deliveries land in that order, so the
    first record overall is the one kept. The table itself remembers the keys: each trigger adds
    those that earlier ones did not write, under ``epoch=<batch id>``, which a replay overwrites.
    """
    records = parse_delivery_records(unique_deliveries(stream), keep=("file_id", "received_at"))
    typed = typed_catalog_records(records, keep=LANDING_ORDER).select(*LANDING_ORDER, *MOVIE_KEY)

    def append_unseen(batch: DataFrame, epoch: int) -> None:
        first = relational.dedup_keep_first(batch, MOVIE_KEY, LANDING_ORDER).drop("received_at")
        if epoch > 0:
            seen = batch.sparkSession.read.parquet(table_path).filter(F.col("epoch") < epoch).select(*[F.col(c).alias(f"_{c}") for c in MOVIE_KEY])
            first = first.join(seen, reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in MOVIE_KEY]), "left_anti")
        first.write.mode("overwrite").parquet(f"{table_path}/epoch={epoch}")

    return _start(typed.writeStream.foreachBatch(append_unseen).option("checkpointLocation", checkpoint), trigger or {"availableNow": True})


# ----------------------------------------------------------------------------- counts per batch date


def batch_date_counts_stream(
    stream: DataFrame,
    table_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Deliveries and well-formed records per batch date, updated as files land.

    A streaming aggregate keyed by ``batch_date`` with no watermark on it, so a file for an
    old batch date still updates its count. The complete result (one row per batch date)
    is written under ``epoch=<batch id>`` on every trigger; a replayed trigger rewrites its
    own folder, so counts are never doubled. ``read_latest_counts`` reads the newest.
    """
    per_file = unique_deliveries(stream).select(
        "batch_date", well_formed_record_count(F.col("body")).alias("records")
    )
    counts = per_file.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("deliveries"), F.sum("records").cast("bigint").alias("records")
    )

    def write_epoch(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/epoch={epoch}")

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write_epoch)
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, trigger or {"availableNow": True})


def read_latest_counts(spark: SparkSession, table_path: str) -> DataFrame:
    table = spark.read.parquet(table_path)
    latest = table.agg(F.max("epoch").alias("_latest"))
    return table.join(F.broadcast(latest), F.col("epoch") == F.col("_latest")).select("batch_date", "deliveries", "records")


# ----------------------------------------------------------------------------- whole-table runs


def _catalog_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    # As a pattern, the path names the table whether it is one file or a folder of part files.
    return delivery_stream(spark, f"{data_dir}/catalog_files.parque[t]")


def stream_catalog_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every delivery of a catalog folder into the typed table; return the table."""
    root = scratch_path(spark, "stream_ingest")
    ingest_stream(_catalog_stream(spark, data_dir), f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return read_ingest_table(spark, f"{root}/table")


def stream_running_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the deliveries, keeping the first record per movie key; return the table."""
    root = scratch_path(spark, "stream_first_records")
    first_records_stream(_catalog_stream(spark, data_dir), f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/table").select("file_id", "record_no", *MOVIE_KEY)


def stream_batch_date_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the deliveries, counting deliveries and records per batch date."""
    root = scratch_path(spark, "stream_batch_date_counts")
    batch_date_counts_stream(_catalog_stream(spark, data_dir), f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return read_latest_counts(spark, f"{root}/table")
