"""The sketched statistics stay within their stated error of the exact ones."""

from __future__ import annotations

import bisect
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewash.operators import profile
from tablewash.plans import clean_catalog, raw_catalog
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


def _rank_gap(sorted_values, v, target):
    """Distance from ``target`` to the nearest 1-based rank that ``v`` holds in the sorted list."""
    lo = bisect.bisect_left(sorted_values, v) + 1
    hi = bisect.bisect_right(sorted_values, v)
    assert lo <= hi, f"{v} is not a value of the column"
    return 0.0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_companies_within_five_percent(spark, folder):
    path = data_dir(folder)
    got = raw_catalog.approx_distinct_companies(spark, path).collect()
    exact = raw_catalog.distinct_company_count(spark, path).collect()[0][0]
    assert len(got) == 1
    assert abs(got[0]["approx_distinct_companies"] - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_numeric_summary_quartile_ranks(spark, folder):
    path = data_dir(folder)
    got = {r["column_name"]: r for r in raw_catalog.approx_numeric_summary(spark, path).collect()}
    exact = {r["column_name"]: r for r in raw_catalog.numeric_summary(spark, path).collect()}
    assert set(got) == set(raw_catalog.NUMERIC_SUMMARY_COLUMNS) == set(exact)
    rows = raw_catalog.records(spark, path).select(*raw_catalog.NUMERIC_SUMMARY_COLUMNS).collect()
    for col, row in got.items():
        values = sorted(float(r[col]) for r in rows if r[col] is not None and r[col] == r[col])
        n = len(values)
        assert row["count"] == exact[col]["count"] == n
        if n == 0:
            assert all(row[s] is None for s in ("mean", "min", "p25", "p50", "p75", "max"))
            continue
        assert row["min"] == values[0] and row["max"] == values[-1]
        assert row["mean"] == pytest.approx(sum(values) / n, rel=1e-9)
        for q, stat in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert _rank_gap(values, row[stat], q * n) <= 0.01 * n, (col, stat)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_genre_median_rank(spark, folder):
    path = data_dir(folder)
    got = {r["genre"]: r for r in clean_catalog.approx_genre_median_audience(spark, path).collect()}
    published = spark.read.parquet(f"{path}/published_catalog.parquet")
    known = published.filter(~F.col("directors").eqNullSafe("nr"))
    by_genre = defaultdict(list)
    for r in clean_catalog.genre_elements(known).select("genre", "audience_rating").collect():
        if r["audience_rating"] is not None and r["audience_rating"] == r["audience_rating"]:
            by_genre[r["genre"]].append(float(r["audience_rating"]))
    assert set(got) == set(by_genre)
    for genre, values in by_genre.items():
        values.sort()
        n = len(values)
        assert got[genre]["n"] == n
        assert _rank_gap(values, got[genre]["approx_median"], (n + 1) / 2) <= max(1.0, 0.01 * n), genre


def test_bracketed_quartiles_are_exact(spark):
    # Made-up values with many ties; the low accuracy makes every bracket narrower than its column.
    rng = np.random.default_rng(3)
    few, many = rng.integers(0, 5, 1001).astype(float), rng.normal(size=1001)
    rows = [(float(a), float(b) if i % 7 else None, None) for i, (a, b) in enumerate(zip(few, many))]
    df = spark.createDataFrame(rows, "few double, many double, nothing double")
    got = {r["column_name"]: r["quantiles"] for r in profile.exact_quantiles(df, df.columns, accuracy=50).collect()}
    present = [b for i, b in enumerate(many) if i % 7]
    assert set(got) == {"few", "many"}
    assert np.allclose(got["few"], np.quantile(few, profile.QUARTILES)) and np.allclose(got["many"], np.quantile(present, profile.QUARTILES))
