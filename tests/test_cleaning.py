"""The whole cleaning job on a small hand-worked catalog, and on the real tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablewash.plans import jobs
from tablewash.operators import matching, profile
from tablewash.plans.cleaning import MOVIE_SPEC, clean_table
from tablewash.sources.csv_folder import read_csv_folder, write_csv_folder
from tablewash.sources.deliveries import NULL_TOKENS
from tablewash.sources.tables import read_table
from tests.conftest import data_dir

RAW_SCHEMA = (
    "row_id bigint, movie_link string, movie_title string, movie_info string, critics_consensus string, "
    "content_rating string, genres string, directors string, authors string, actors string, "
    "original_release_date string, streaming_release_date string, runtime double, production_company string, "
    "tomatometer_status string, tomatometer_rating double, tomatometer_count bigint, audience_status string, "
    "audience_rating double, audience_count bigint, tomatometer_top_critics_count bigint, "
    "tomatometer_fresh_critics_count bigint, tomatometer_rotten_critics_count bigint"
)

# Made-up movies for the test: (row_id, title, original date, directors, genres, critic,
# audience, company, content rating).
WORKED = [
    (1, "Alpha", "2001-05-01", "Ann O'Neil", "Drama, Action", 80.0, 60.0, "Northwind Pictures, Inc.", "PG-13"),
    (2, "Alpha", "2001-05-01", "Ann O'Neil", "Comedy", 5.0, 5.0, "Other", "G"),
    (3, "ALPHA", "2001-05-01", "Ann O'Neil", "Action & Drama", None, 100.0, "Northwind", "R"),
    (4, None, "1999-01-01", "Max Lund", "Comedy", 50.0, 50.0, "Other", "G"),
    (5, "Beta", None, "José Núñez & Ann O'Neil", "action,drama", None, None, "Northwinds", None),
    (6, "Gamma", "unknown", None, "Western", None, None, "Films Inc.", "NC-17"),
    (7, "Delta", "2002-03-09", "Jean-Luc Roy", None, 10.0, None, None, "PG"),
]


def _raw(spark):
    rows = [
        (rid, f"m/{rid}", title, "info", None, rating, genres, directors, "Writer", "Actor", date, "2010-01-01",
         90.0, company, "Fresh", critic, 10, "Upright", audience, 100, 1, 5, 5)
        for rid, title, date, directors, genres, critic, audience, company, rating in WORKED
    ]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def _terms(spark):
    return read_table(spark, data_dir("sf0.001"), "cleaning_terms")


def test_worked_example(spark):
    result = clean_table(_raw(spark), MOVIE_SPEC, _terms(spark))
    got = {r["row_id"]: r for r in result.table.collect()}
    assert sorted(got) == [1, 3, 5, 6, 7]
    expected = {
        1: ("alpha", dt.date(2001, 5, 1), "ann o'neil", "action, drama", 80.0, 60.0, "northwind", "g"),
        3: ("alpha", dt.date(2001, 5, 1), "ann o'neil", "action, drama", 100.0, 100.0, "northwind", "r"),
        5: ("beta", dt.date(1900, 1, 1), "ann o'neil, josé núñez", "action, drama", 90.0, 80.0, "northwind", "nr"),
        6: ("gamma", dt.date(1900, 1, 1), "nr", "western", 70.0, 62.5, "", "nc17"),
        7: ("delta", dt.date(2002, 3, 9), "jean-luc roy", "nr", 10.0, 10.0, "nr", "pg"),
    }
    for rid, exp in expected.items():
        r = got[rid]
        assert (
            r["movie_title"], r["original_release_date"], r["directors"], r["genres"], r["tomatometer_rating"],
            r["audience_rating"], r["production_company"], r["content_rating"],
        ) == exp
    assert result.table.columns == ["row_id", *MOVIE_SPEC.output_columns]
    audit = result.date_audit.collect()[0]
    assert (audit["null_cells"], audit["sentinel_cells"], audit["status"]) == (1, 2, "Fill data error: 2 != 1")


def test_worked_example_charts(spark):
    table = clean_table(_raw(spark), MOVIE_SPEC, _terms(spark)).table
    charts = jobs.chart_tables(table)
    as_dict = {name: {r["label"]: r["value"] for r in df.collect()} for name, df in charts.items()}
    assert as_dict["top_genres"] == {"action": 3.0, "drama": 3.0, "nr": 1.0}
    assert as_dict["top_directors"] == {"Ann O'Neil": 3.0, "Jean-Luc Roy": 1.0, "Jose Nunez": 1.0}
    assert as_dict["top_genres_by_audience_median"] == {"action": 80.0, "drama": 80.0, "nr": 10.0}
    assert as_dict["yearly_tomatometer_rating"] == {"2001": 90.0, "2002": 10.0}
    assert as_dict["yearly_audience_rating"] == {"2001": 80.0, "2002": 10.0}
    assert as_dict["perfect_score_kpi"] == {"movie_count": 5.0, "perfect_count": 1.0}
    years = as_dict["release_year_histogram"]
    assert len(years) == 102 and years["1900"] == 2.0 and years["2001"] == 3.0
    assert sum(years.values()) == 5.0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cleaning_job_on_catalog(spark, folder):
    path = data_dir(folder)
    out = jobs.clean_movie_catalog(spark, path)
    raw = read_table(spark, path, "movie_records")
    assert out.columns == ["row_id", *MOVIE_SPEC.output_columns]
    n = out.count()
    assert out.select("row_id").distinct().count() == n
    assert n <= raw.filter(F.col("movie_title").isNotNull()).count()
    # Only ratings can stay null, and only when a whole column is empty.
    for c in MOVIE_SPEC.output_columns:
        assert out.filter(F.col(c).isNull()).count() == 0, c
    vocab = {"g", "nc17", "nr", "pg", "pg13", "r"}
    assert {r[0] for r in out.select("content_rating").distinct().collect()} <= vocab


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_untyped_csv_gives_the_same_catalog(spark, folder):
    path = data_dir(folder)
    raw = read_table(spark, path, "movie_records")
    text = [c for c, t in raw.dtypes if t == "string"]
    raw = raw.withColumns({c: F.when(~F.col(c).isin(*NULL_TOKENS), F.col(c)) for c in text} | {"runtime": F.nanvl("runtime", F.lit(None).cast("double"))})
    expected = clean_table(raw, MOVIE_SPEC, read_table(spark, path, "cleaning_terms")).table
    got = jobs.clean_catalog_from_untyped_csv(spark, path)
    assert got.dtypes == expected.dtypes
    # Means are added up in another order, so they may differ in the last digits.
    close = {c: F.round(c, 6) for c in MOVIE_SPEC.ratings}
    got, expected = got.withColumns(close), expected.withColumns(close)
    assert got.exceptAll(expected).count() == expected.exceptAll(got).count() == 0


def test_csv_types_are_inferred_and_text_comes_back_exactly(spark, tmp_path):
    # Made-up cells with outer blanks, line breaks, quotes and text that looks like numbers.
    rows = [(1, 1.5, " a\r\nb ", "007", None), (2, None, 'say "x", y\\', "NA", None), (3, 4.0, "\t#\n", "1", None), (4, 1e20, "\rz", "", None)]
    df = spark.createDataFrame(rows, "n int, x double, s string, `id.code` string, nothing string").coalesce(1)
    back = read_csv_folder(spark, write_csv_folder(df, f"{tmp_path}/csv"), text_columns=["id.code"], order_column="place")
    assert [t for _, t in back.dtypes[1:]] == ["bigint", "double", "string", "string", "string"]
    expected = [(n, x, s, None if code in NULL_TOKENS else code, None) for n, x, s, code, _ in rows]
    assert [tuple(r)[1:] for r in back.orderBy("place").collect()] == expected


def test_column_report_lists_types_and_missing_cells_of_both_sides(spark):
    dirty = spark.createDataFrame([(1.0, None), (float("nan"), "x"), (None, "")], "a double, b string")
    clean = spark.createDataFrame([(1, "x")], "a bigint, c string")
    got = {tuple(r) for r in profile.column_report(dirty, clean).collect()}
    assert got == {("a", "double", "bigint", 2, 0), ("b", "string", None, 1, None), ("c", None, "string", None, 0)}


def test_labels_match_terms_by_letters_and_digits(spark):
    terms = spark.createDataFrame([(1, 1, "g"), (2, 2, "nc17"), (3, 3, "pg"), (4, 4, "PG-13"), (5, 5, "r"), (6, 4, "pg13")], "term_id int, position int, term string")
    cases = {"PG-13": "PG-13", " Pg 13": "PG-13", "NC-17": "nc17", "TV-MA": "nr", "--": "nr", "": "nr", None: "nr", "R.": "r", "pg1": "PG-13"}
    df = spark.createDataFrame([(c,) for c in cases], "label string")
    got = {r["label"]: r["best"] for r in matching.match_ignoring_punctuation(df, "label", terms, "best").collect()}
    assert got == cases


def test_cleaning_job_writes_its_table_reports_and_audit(spark, tmp_path):
    out = jobs.run_cleaning_job(spark, _raw(spark), _terms(spark), f"{tmp_path}/out")
    rows = out.table.drop("row_id")
    written = read_csv_folder(spark, f"{tmp_path}/out/clean_csv", rows.schema)
    blank = {c: F.nullif(F.col(c), F.lit("")) for c, t in rows.dtypes if t == "string"}
    assert sorted(map(str, written.collect())) == sorted(map(str, rows.withColumns(blank).collect()))
    report = {r["side"]: (r["row_count"], r["column_count"]) for r in spark.read.parquet(f"{tmp_path}/out/report").collect()}
    assert report == {"dirty": (7, 22), "clean": (5, 14)}
    columns = {r["column_name"]: (r["dirty_type"], r["clean_type"]) for r in spark.read.parquet(f"{tmp_path}/out/columns").collect()}
    assert columns["original_release_date"] == ("string", "date") and columns["movie_info"] == ("string", None)
    assert [r["status"] for r in spark.read.parquet(f"{tmp_path}/out/date_audit").collect()] == ["Fill data error: 2 != 1"]


def test_cleaning_job_on_an_empty_catalog(spark, tmp_path):
    for n, nothing in enumerate((_raw(spark).limit(0), _raw(spark).filter("row_id < 0"))):
        out = jobs.run_cleaning_job(spark, nothing, _terms(spark), f"{tmp_path}/{n}")
        assert out.table.count() == 0
        assert sorted(tuple(r) for r in out.report.collect()) == [("clean", 0, 14, 0, 0), ("dirty", 0, 22, 0, 0)]
