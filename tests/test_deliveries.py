"""Delivered CSV files parse exactly as a standard CSV reader parses them."""

from __future__ import annotations

import csv
import io

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablewash.plans import deliveries
from tablewash.sources.deliveries import CATALOG_COLUMNS, NULL_TOKENS, malformed_records, parse_delivery_records, typed_catalog_records
from tests.conftest import data_dir

_NUMERIC = {name for name, t in CATALOG_COLUMNS if t != "string"}


def _python_parse(folder):
    files = pq.read_table(f"{data_dir(folder)}/catalog_files.parquet").to_pandas().drop_duplicates("file_id")
    good, bad = {}, set()
    for fid, body in zip(files.file_id, files.body):
        body = body[1:] if body.startswith("﻿") else body
        rows = [r for r in csv.reader(io.StringIO(body, newline="")) if r]
        header = rows[0]
        for n, row in enumerate(rows[1:], start=1):
            if len(row) != len(CATALOG_COLUMNS):
                bad.add((int(fid), n))
            else:
                good[(int(fid), n)] = dict(zip(header, row))
    return good, bad


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_matches_standard_csv_reader(spark, folder):
    exp_good, exp_bad = _python_parse(folder)
    got = {(r["file_id"], r["record_no"]): r for r in deliveries.catalog_csv_ingest(spark, data_dir(folder)).collect()}
    assert set(got) == set(exp_good)
    nulls = set(NULL_TOKENS)
    for key, fields in exp_good.items():
        row = got[key]
        for name, raw in fields.items():
            expected = None if raw in nulls else raw
            if name in _NUMERIC:
                if expected is not None:
                    try:
                        expected = float(expected)
                    except ValueError:
                        expected = None
                value = row[name]
                assert (value is None and expected is None) or float(value) == expected, (key, name, raw, value)
            else:
                assert row[name] == expected, (key, name)
    files = deliveries.deliveries(spark, data_dir(folder))
    bad = {(r["file_id"], r["record_no"]) for r in malformed_records(parse_delivery_records(files)).collect()}
    assert bad == exp_bad


def test_dedup_across_files_keeps_first_in_landing_order(spark):
    folder = "sf0.01"
    files = pq.read_table(f"{data_dir(folder)}/catalog_files.parquet").to_pandas().drop_duplicates("file_id")
    order = {int(f): (r, int(f)) for f, r in zip(files.file_id, files.received_at)}
    good, _ = _python_parse(folder)
    first = {}
    for (fid, n), fields in sorted(good.items(), key=lambda kv: (order[kv[0][0]], kv[0][1])):
        key = tuple(None if fields[c] in set(NULL_TOKENS) else fields[c] for c in deliveries.MOVIE_KEY)
        first.setdefault(key, (fid, n))
    got = {(r["file_id"], r["record_no"]) for r in deliveries.catalog_files_dedup(spark, data_dir(folder)).collect()}
    assert got == set(first.values())


def test_quoting_line_ends_and_tokens(spark):
    # Made-up delivery bodies for the test: a byte-order mark, CRLF line ends, quoted commas,
    # doubled quotes and line breaks, null tokens, whole numbers written with a decimal point,
    # a short record and columns in another order.
    header = ",".join(n for n, _ in CATALOG_COLUMNS)
    values = {n: "x" for n, _ in CATALOG_COLUMNS}
    values.update(movie_title='"A, ""B""\r\nC"', runtime="87.0", tomatometer_count="12.0", audience_count="NA",
                  directors=" lead ", genres="#N/A", audience_rating="n/a")
    record = ",".join(values[n] for n, _ in CATALOG_COLUMNS)
    reordered = list(reversed([n for n, _ in CATALOG_COLUMNS]))
    body1 = "﻿" + header + "\r\n" + record + "\r\nshort,row\r\n"
    body2 = ",".join(reordered) + "\n" + ",".join(values[n] for n in reordered) + "\n"
    files = spark.createDataFrame([(1, body1), (2, body2)], "file_id bigint, body string")
    records = parse_delivery_records(files)
    rows = {(r["file_id"], r["record_no"]): r for r in typed_catalog_records(records).collect()}
    assert set(rows) == {(1, 1), (2, 1)}
    for key in rows:
        r = rows[key]
        assert r["movie_title"] == 'A, "B"\r\nC'
        assert r["runtime"] == 87.0 and r["tomatometer_count"] == 12 and r["audience_count"] is None
        assert r["directors"] == " lead " and r["genres"] is None and r["audience_rating"] is None
    bad = malformed_records(records).collect()
    assert [(r["file_id"], r["record_no"], r["n_fields"]) for r in bad] == [(1, 2, 2)]
    assert records.filter(F.col("record_no") > 2).count() == 0


def test_stray_quotes_match_standard_csv_reader(spark):
    # Made-up records: quotes inside plain text, text after a closing quote, an unclosed quote.
    lines = ['a,b,c', 'x,5" disc,z', '"q" tail,"say ""hi""",z', '"a"b"c,,', ',', 'x,"two\r\nlines",z', '', '"",y,"', 'open,"to, the\nend']
    body = "\n".join(lines[:-2] + lines[-1:])
    files = spark.createDataFrame([(1, body), (2, "\r\n".join(lines[:-1])), (3, ""), (4, None)], "file_id bigint, body string")
    rows = parse_delivery_records(files).orderBy("file_id", "record_no").collect()
    for file_id, text in ((1, body), (2, "\r\n".join(lines[:-1]))):
        expected = [r for r in csv.reader(io.StringIO(text, newline="")) if r][1:]
        assert [r["fields"] for r in rows if r["file_id"] == file_id] == expected
    assert {r["file_id"] for r in rows} == {1, 2}
    quarantined = [r["raw_record"] for r in malformed_records(parse_delivery_records(files), expected_fields=3).collect()]
    assert "," in quarantined and 'open,"to, the\nend' in quarantined


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_movie_history_equals_a_scan_in_landing_order(spark, folder):
    records = deliveries.well_formed_records(spark, data_dir(folder)).orderBy(*deliveries.LANDING_ORDER).collect()
    last, expected = {}, {}
    for r in records:
        values, key = tuple(r[name] for name, _ in CATALOG_COLUMNS), tuple(r[c] for c in deliveries.MOVIE_KEY)
        if r["movie_title"] is None or last.get(key, (None,))[0] == values:
            continue
        if key in last:
            expected[last[key][1]][2] = r["received_at"]
        place = (r["file_id"], r["record_no"])
        expected[place] = [last[key][2] + 1 if key in last else 1, r["received_at"], None, r["audience_count"]]
        last[key] = (values, place, expected[place][0])
    found = deliveries.delivered_movie_history(spark, data_dir(folder)).collect()
    assert {(r["file_id"], r["record_no"]): [r["version"], r["valid_from"], r["valid_to"], r["audience_count"]] for r in found} == expected
    assert len(found) == len(expected) > len(last)
