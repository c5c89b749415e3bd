"""Updates of a published catalog: only new movies are written, filled from the whole catalog."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablewash.operators import aggregate, impute, profile
from tablewash.plans import catalog_updates
from tablewash.plans.catalog_updates import GrowingCatalog
from tablewash.plans.cleaning import MOVIE_SPEC
from tablewash.sources.tables import read_table
from tests.conftest import data_dir

KEY = list(MOVIE_SPEC.duplicate_key)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_deliveries_append_exactly_the_missing_movies(spark, folder, monkeypatch, tmp_path):
    path = data_dir(folder)
    monkeypatch.setattr(catalog_updates, "scratch_path", lambda spark, name: f"{tmp_path}/{name}")
    new = catalog_updates.catalog_update_from_deliveries(spark, path)
    appended = spark.read.parquet(f"{tmp_path}/catalog_update/appended")
    published = read_table(spark, path, "published_catalog")
    assert appended.columns == published.columns
    assert new.join(published, KEY, "left_semi").count() == 0
    assert new.join(appended, KEY, "left_anti").count() == 0
    assert appended.count() == new.count() > 0
    assert appended.join(published, "row_id").count() == 0
    assert appended.select("row_id").distinct().count() == appended.count()


def test_updates_in_parts_keep_the_counts_of_the_whole_catalog(spark, tmp_path):
    path = data_dir("sf0.01")
    raw, terms = read_table(spark, path, "movie_records"), read_table(spark, path, "cleaning_terms")
    catalog = GrowingCatalog(read_table(spark, path, "published_catalog"), f"{tmp_path}/catalog").start()
    half = F.col("row_id") % 2 == 0
    first, second = (catalog.append(raw.filter(part), terms).count() for part in (half, ~half))
    assert first > 0 and second > 0
    assert catalog.append(raw, terms).count() == catalog.append(raw, terms).count() == 0
    movies = catalog.movies()
    assert movies.count() == catalog.published.count() + first + second
    stored = catalog.rating_counts().groupBy("genres", "column_name", "value").agg(F.sum("rows").alias("rows"))
    whole = impute.count_values(movies, MOVIE_SPEC.ratings, "genres")
    assert stored.exceptAll(whole).count() == whole.exceptAll(stored).count() == 0
    studios = movies.select("production_company").distinct().join(catalog.names().mapping, F.col("production_company") == F.col("name"), "left_anti")
    assert studios.filter("production_company IS NOT NULL").count() == 0


def test_large_groups_have_exact_medians_too(spark, monkeypatch):
    # Made-up measures: two large groups of continuous values, one small group and one without values.
    rows = spark.range(30_000).select(
        F.when(F.col("id") % 100 == 0, "small").when(F.col("id") % 3 == 0, "b").otherwise("a").alias("g"),
        F.when(F.col("id") % 7 > 0, F.sin(F.col("id").cast("double")) * 1000).alias("x"),
        F.when(F.col("id") % 3 > 0, (F.col("id") % 50).cast("double")).alias("y"),
    ).unionByName(spark.createDataFrame([("void", None, None), (None, 1.0, 2.0), (None, 3.0, float("nan"))], "g string, x double, y double"))
    medians = lambda: {r["g"]: tuple(m and round(m, 9) for m in r[1:]) for r in aggregate.exact_medians(rows, ["g"], ["x", "y"], ["mx", "my"]).collect()}
    expected = medians()
    monkeypatch.setattr(aggregate, "LARGE_GROUP", 1000)
    assert medians() == expected and len(expected) == 5
    # So few values a sketch that only the middle ones of each group are looked at.
    narrow = profile.exact_quantiles(rows, ["x"], [0.5], accuracy=100, by=["g"]).collect()
    assert {r["g"]: round(r["quantiles"][0], 9) for r in narrow} == {g: x for g, (x, _) in expected.items() if g and x is not None}
