"""Streams over landing deliveries resume after a stop and end equal to the batch jobs."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from tablewash.plans import deliveries
from tablewash.streaming import catalog_stream as cs
from tests.conftest import data_dir

FOLDER = "sf0.01"


def _land(landing: str, table: pa.Table, start: int, stop: int) -> None:
    """Write rows [start, stop) of the deliveries, one landing file per row, in landing order."""
    for i in range(start, stop):
        pq.write_table(table.slice(i, 1), os.path.join(landing, f"landed-{i:05d}.parquet"))


def _staged_run(spark, start_stream, read):
    table = pq.read_table(os.path.join(data_dir(FOLDER), "catalog_files.parquet"))
    table = table.sort_by([("received_at", "ascending"), ("file_id", "ascending")])
    work = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    half = table.num_rows // 2
    _land(landing, table, 0, half)
    stream = cs.delivery_stream(spark, landing, max_files_per_trigger=1)
    start_stream(stream, os.path.join(work, "out"), os.path.join(work, "checkpoint")).awaitTermination()
    first = read(spark, os.path.join(work, "out")).count()
    _land(landing, table, half, table.num_rows)
    stream = cs.delivery_stream(spark, landing, max_files_per_trigger=1)
    start_stream(stream, os.path.join(work, "out"), os.path.join(work, "checkpoint")).awaitTermination()
    return first, read(spark, os.path.join(work, "out"))


def test_ingest_resumes_without_loss_or_repeat(spark):
    first, out = _staged_run(spark, cs.ingest_stream, cs.read_ingest_table)
    rows = sorted(map(tuple, out.collect()))
    expected = sorted(map(tuple, deliveries.catalog_csv_ingest(spark, data_dir(FOLDER)).collect()))
    assert 0 < first < len(rows)
    assert rows == expected


def test_running_dedup_resumes(spark):
    _, out = _staged_run(spark, cs.first_records_stream, lambda s, p: s.read.parquet(p))
    rows = sorted(map(tuple, out.select("file_id", "record_no", *cs.MOVIE_KEY).collect()), key=str)
    expected = sorted(map(tuple, deliveries.catalog_files_dedup(spark, data_dir(FOLDER)).collect()), key=str)
    assert rows == expected


def test_batch_date_counts_resume(spark):
    _, out = _staged_run(spark, cs.batch_date_counts_stream, cs.read_latest_counts)
    got = {r["batch_date"]: (r["deliveries"], r["records"]) for r in out.collect()}
    files = deliveries.deliveries(spark, data_dir(FOLDER))
    records = deliveries.delivery_records(files, keep=("file_id", "batch_date"))
    good = records.filter("n_fields = 22").groupBy("batch_date").count().collect()
    per_date = files.groupBy("batch_date").count().collect()
    expected = {r["batch_date"]: (r["count"], 0) for r in per_date}
    for r in good:
        expected[r["batch_date"]] = (expected[r["batch_date"]][0], r["count"])
    assert got == expected


def test_streams_take_a_folder_and_deliveries_in_reverse(spark):
    table = pq.read_table(os.path.join(data_dir("sf0.001"), "catalog_files.parquet")).sort_by([("received_at", "descending")])
    work = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(work, "catalog_files.parquet")
    os.makedirs(landing)
    step = -(-table.num_rows // 4)
    for i in range(4):
        pq.write_table(table.slice(i * step, step), os.path.join(landing, f"part-{i}.parquet"))
        os.utime(os.path.join(landing, f"part-{i}.parquet"), (1_700_000_000 + i, 1_700_000_000 + i))
    stream = cs.delivery_stream(spark, f"{work}/catalog_files.parque[t]", max_files_per_trigger=1)
    cs.ingest_stream(stream, f"{work}/out", f"{work}/checkpoint").awaitTermination()
    expected = deliveries.catalog_csv_ingest(spark, data_dir("sf0.001")).count()
    assert cs.read_ingest_table(spark, f"{work}/out").count() == expected
    assert cs.stream_catalog_file_ingest(spark, work).count() == expected
