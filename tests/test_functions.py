"""Column functions and operators on small built cases, including odd values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablewash.functions.text import canonical_set, fold_ascii, parse_ymd_date, split_trimmed, strip_ws, title_case_ascii
from tablewash.operators import aggregate, impute, relational, text


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_canonical_sets(spark):
    got = _one(spark, lambda c: F.array_join(canonical_set(F.lower(c)), ", "), ["Drama, Action & Adventure", "B, a ,b", "a,", None])
    assert got == ["action, adventure, drama", "a, b", ", a", None]
    assert _one(spark, canonical_set, ["Drama, Action & Adventure"])[0] == ["Action", "Adventure", "Drama"]


def test_strip_unicode_white_space(spark):
    assert _one(spark, strip_ws, ["  x y　\t", "", None]) == ["x y", "", None]
    assert _one(spark, lambda c: split_trimmed(c, ","), [" a , b,, "])[0] == ["a", "b", "", ""]


def test_fold_and_title_case(spark):
    assert _one(spark, fold_ascii, ["søren weiß", "núñez", "ÆØÅ æøå łđðþı", "é", "Ωmega", None]) == [
        "soren weiss", "nunez", "AEOA aeoa lddthi", "e", "Ωmega", None,
    ]
    assert _one(spark, title_case_ascii, ["jean-luc o'brien j.j. 3rd", "", "ÉCOLE de x", "mcDONALD"]) == [
        "Jean-Luc O'Brien J.J. 3Rd", "", "ÉCole De X", "Mcdonald",
    ]


def test_dates(spark):
    got = _one(spark, parse_ymd_date, ["2001-2-3", "2001-02-30", "0000-00-00", "unknown", None, "20011-1-1", " 2001-01-01"])
    assert got == [dt.date(2001, 2, 3), None, None, None, None, None, None]
    df = spark.createDataFrame([("2001-2-3",), ("2001-02-30",), (None,)], "d string")
    filled = [r[0] for r in impute.fill_dates(df, ["d"]).collect()]
    assert filled == [dt.date(2001, 2, 3), dt.date(1900, 1, 1), dt.date(1900, 1, 1)]


def test_normalize_names(spark):
    stop = ["inc", "corp", "corporation", "limited", "ltd", "plc", "pictures", "picture", "co", "entertainment",
            "films", "film", "studios", "corporat"]
    df = spark.createDataFrame([("Zed & Abel",), ("Co-Op Films",), ("N.W. Media",), ("Éco Filmworks",),
                                ("Harborlight Pictures, Inc.",), ("Macepa Studio",), (None,), ("Films Inc.",)], "c string")
    sets = text.set_to_string(text.split_to_set(text.lowercase_strings(df), ["c"]), ["c"])
    got = [r[0] for r in text.normalize_names(sets, "c", stop).collect()]
    assert got == ["abel zed", "op", "nw media", "éco filmworks", "harborlight", "macepa studio", None, ""]


def test_dedup_keeps_first_with_null_keys(spark):
    df = spark.createDataFrame([(2, "t", None), (1, "t", None), (3, "T", None), (4, None, None)], "row_id long, a string, b string")
    got = sorted(r[0] for r in relational.dedup_keep_first(df, ["a", "b"], ["row_id"]).collect())
    assert got == [1, 3, 4]


def test_imputation_stages(spark):
    df = spark.createDataFrame(
        [(1, "g", 80.0, 60.0), (2, "g", None, 100.0), (3, "g", None, None), (4, "h", None, None), (5, "h", float("nan"), 10.0)],
        "id int, g string, a double, b double",
    )
    out = {r["id"]: (r["a"], r["b"]) for r in impute.impute_cascade(df, ["a", "b"], "g").collect()}
    assert out[2] == (100.0, 100.0)
    assert out[3] == (90.0, 80.0)
    assert out[5] == (10.0, 10.0)
    assert out[4] == (10.0, 10.0)


def test_median_and_histograms(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (None,)], "v double")
    assert aggregate.group_median(df, [], "v", "m").collect()[0][0] == 1.5
    h = spark.createDataFrame([(0.0,), (5.0,), (100.0,)], "v double")
    counts = {r["bin"]: r["movie_count"] for r in aggregate.histogram(spark, h, "v", 20).collect()}
    assert counts[1] == 1 and counts[2] == 1 and counts[20] == 1 and sum(counts.values()) == 3 and len(counts) == 20
    const = spark.createDataFrame([(7.0,), (7.0,)], "v double")
    rows = aggregate.histogram(spark, const, "v", 20).orderBy("bin").collect()
    assert rows[0]["bin_start"] == 6.5 and rows[-1]["bin_end"] == 7.5 and sum(r["movie_count"] for r in rows) == 2
    years = spark.createDataFrame([(2001,), (2003,), (2003,), (2000,)], "y int")
    assert [tuple(r) for r in aggregate.integer_histogram(years, "y").orderBy("bin_start").collect()] == [(2000, 1), (2001, 1), (2002, 2)]
    one = spark.createDataFrame([(1999,)], "y int")
    assert [tuple(r) for r in aggregate.integer_histogram(one, "y").collect()] == [(1999, 1)]
    empty = spark.createDataFrame([], "v double")
    assert aggregate.histogram(spark, empty, "v", 20).count() == 0


@pytest.mark.parametrize("approx", [False, True])
def test_numeric_summary_of_empty_and_constant(spark, approx):
    from tablewash.operators import profile

    df = spark.createDataFrame([(None, 3.0), (None, 3.0)], "a double, b double")
    rows = {r["column_name"]: r for r in profile.numeric_summary(df, ["a", "b"], approx=approx).collect()}
    assert rows["a"]["count"] == 0 and rows["a"]["mean"] is None and rows["a"]["p50"] is None
    assert rows["b"]["p25"] == 3.0 and rows["b"]["stddev"] == 0.0


def test_fold_reaches_letters_with_two_marks(spark):
    from pyspark.sql import functions as F

    from tablewash.functions.text import fold_ascii

    assert spark.range(1).select(fold_ascii(F.lit("ǿ ǽ ǣ ø Æ"))).first()[0].lower() == "o ae ae o ae"


def test_fold_drops_marks_of_latin_letters_only(spark):
    cases = {"ǿǽǣ": "oaeae", "e\u0301\u0323x": "ex", "ø\u0301": "o", "и\u0306": "и\u0306", "ά α\u0301": "ά α\u0301", "": "", None: None}
    df = spark.createDataFrame([(c,) for c in cases], "s string")
    assert {r[0]: r[1] for r in df.select("s", fold_ascii("s")).collect()} == cases
