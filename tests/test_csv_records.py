"""Large CSV files cut anywhere, and one CSV file made of all deliveries, read as a plain reader would."""

from __future__ import annotations

import csv
import io
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablewash.plans import deliveries
from tablewash.sources.csv_folder import read_csv_folder, write_csv_folder
from tablewash.sources.csv_records import csv_records
from tablewash.sources.deliveries import CATALOG_COLUMNS, NULL_TOKENS, record_fields
from tests.conftest import data_dir


@pytest.mark.parametrize("split", [64, 1000, 1 << 27])
def test_records_survive_any_split(spark, tmp_path, split):
    # Made-up cells with every kind of quote and line break, in records of one to four fields.
    rng = random.Random(9)
    cells = ["x", "", " y ", '"a,b"', '"say ""hi"""', '"two\nlines"', '"\r\n"', '""', '5" disk', 'a"b"', '"\n\n,"" \n"', "é", '"\n"",""\n"', "c\rd"]
    for n in range(3):
        lines = [",".join(rng.choice(cells) for _ in range(rng.randint(1, 4))) + rng.choice(["\n", "\r\n"]) for _ in range(300)]
        (tmp_path / f"{n}.csv").write_bytes(("a,b,c,d\n" + "".join(rng.choice([line, line, line + "\n"]) for line in lines)).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    spark.conf.set("spark.sql.files.openCostInBytes", 0)
    try:
        found = csv_records(spark, str(tmp_path)).select("file", "position", record_fields(F.col("record")).alias("fields")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    for n in range(3):
        with open(tmp_path / f"{n}.csv", encoding="utf-8", newline="") as file:
            expected = [row for row in _csv_rows(file.read())]
        assert [r["fields"] for r in sorted(found) if r["file"] == f"{n}.csv"] == expected


def _csv_rows(text: str) -> list[list[str]]:
    """Records by a plain scan, character by character; only LF and CRLF end a line."""
    rows, fields, cell, quoted, at = [], [], "", False, 0
    fresh, filled = True, False
    while at < len(text):
        c = text[at]
        if quoted:
            if c == '"' and text[at + 1 : at + 2] == '"':
                cell, at = cell + '"', at + 1
            elif c == '"':
                quoted = False
            else:
                cell += c
        elif c == '"' and fresh:
            quoted = filled = True
        elif c == ",":
            fields.append(cell)
            cell, fresh, filled, at = "", True, True, at + 1
            continue
        elif c == "\n" or text[at : at + 2] == "\r\n":
            if filled:
                rows.append(fields + [cell])
            fields, cell, fresh, filled, at = [], "", True, False, at + (1 if c == "\n" else 2)
            continue
        else:
            cell, filled = cell + c, True
        fresh, at = False, at + 1
    return rows


def test_short_records_are_filled_and_long_ones_refused(spark, tmp_path):
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "x.csv").write_text("﻿id,name,n\n1,a,2.5\n2\n\n3,NA\n", encoding="utf-8")
    table = read_csv_folder(spark, f"{tmp_path}/a", order_column="place")
    assert table.dtypes[1:] == [("id", "bigint"), ("name", "string"), ("n", "double")]
    assert [tuple(r)[1:] for r in table.orderBy("place").collect()] == [(1, "a", 2.5), (2, None, None), (3, None, None)]
    (tmp_path / "a" / "y.csv").write_text("id,name,n\n1,a,2,too many\n", encoding="utf-8")
    with pytest.raises(Exception, match="more than the 3 fields"):
        read_csv_folder(spark, f"{tmp_path}/a").collect()


def test_part_files_keep_the_row_order(spark, tmp_path):
    rows = spark.range(2000).select(F.xxhash64("id").alias("place"), "id").repartition(6)
    path = write_csv_folder(rows, f"{tmp_path}/csv", drop=["place"], order_by="place")
    parts = sorted(p for p in (tmp_path / "csv").iterdir() if p.name.startswith("part-"))
    written = [int(line) for p in parts for line in p.read_text().splitlines() if line != "id"]
    assert written == [r["id"] for r in rows.orderBy("place").collect()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_all_deliveries_as_one_file(spark, folder):
    files = pq.read_table(f"{data_dir(folder)}/catalog_files.parquet").to_pandas().drop_duplicates("file_id")
    expected = []
    for body in files.sort_values(["received_at", "file_id"]).body:
        rows = [r for r in csv.reader(io.StringIO(body.removeprefix("﻿"), newline="")) if r][1:]
        expected += [r + [""] * (22 - len(r)) for r in rows if len(r) <= 22]
    got = deliveries.consolidated_catalog_csv(spark, data_dir(folder)).orderBy("position").collect()
    assert [r["position"] for r in got] == list(range(1, len(expected) + 1))
    for row, fields in zip(got, expected):
        for (name, kind), value in zip(CATALOG_COLUMNS, fields):
            if kind == "string":
                assert row[name] == (None if value in NULL_TOKENS else value), (row["position"], name)
            elif row[name] is not None:
                assert float(value) == row[name]


def test_a_carriage_return_alone_is_text(spark):
    # A made-up delivery with carriage returns inside a field, at a line end and on a blank line.
    files = spark.createDataFrame([(1, "a,b\r\nx\ry,2\r\n\r\n\"q\r\",3\n")], "file_id long, body string")
    got = deliveries.delivery_records(files).orderBy("record_no").collect()
    assert [r["fields"] for r in got] == [["x\ry", "2"], ["q\r", "3"]]
