"""The audit of filter orders against a direct count for each order, and its SQL."""

from __future__ import annotations

import os
import random
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tablewash.llm.filter_audit import DOCUMENT_FILTER_AUDIT_SQL, adjacent_swaps, audit_filters, count_later_copies, document_filter_audit
from tests.conftest import assert_same_rows, data_dir, duck_for


def test_swaps_reach_every_order_once():
    for n in range(1, 7):
        order = list(range(n))
        seen = {tuple(order)}
        for at in adjacent_swaps(n):
            order[at : at + 2] = order[at + 1], order[at]
            assert tuple(order) not in seen
            seen.add(tuple(order))
        assert seen == set(permutations(range(n)))


def test_audit_equals_running_the_filters(spark):
    rng = random.Random(2)
    filters = ["short", "shouty", "rare", "copied"]
    rows = [(rng.choice(["a", "b", None]), *[rng.choice([True, False, False, None]) for _ in filters], rng.random() < 0.3, "x") for _ in range(300)]
    table = spark.createDataFrame(rows, "site string, short boolean, shouty boolean, rare boolean, copied boolean, good boolean, mask string")
    found = {(r["site"], tuple(r["filter_order"]), r["step"]): r for r in audit_filters(table, filters, "site", ["good"]).collect()}
    assert len(found) == 3 * 24 * 4
    removed_in_all = {}
    for site in ("a", "b", None):
        part = [r for r in rows if r[0] == site]
        for order in permutations(range(4)):
            left = part
            for step, i in enumerate(order, 1):
                removed = [r for r in left if r[i + 1]]
                left = [r for r in left if not r[i + 1]]
                got = found[site, tuple(filters[j] for j in order), step]
                alone = sum(1 for r in part if r[i + 1] and not any(r[j + 1] for j in range(4) if j != i))
                redundant = sum(1 for r in part if r[i + 1]) - len(removed)
                assert (got["filter"], got["kept"], got["removed"], got["redundant"]) == (filters[i], len(left), len(removed), redundant)
                assert (got["unique_fails"], got["lost_good"]) == (alone, sum(r[5] for r in removed))
                removed_in_all[site, filters[i]] = removed_in_all.get((site, filters[i]), 0) + len(removed)
    assert all(r["shapley"] == removed_in_all[r["site"], r["filter"]] for r in found.values())
    assert audit_filters(table.limit(0), filters, "site").count() == 0
    with pytest.raises(ValueError):
        audit_filters(table, filters * 3, "site")


def test_only_rows_after_the_first_of_a_text_are_copies(spark):
    rows = [(1, "x", "a"), (2, "x", "a"), (3, "x", "b"), (1, "x", "a"), (None, "x", "a"), (None, "y", "b"), (7, "y", "b"), (8, "z", None)]
    counted = count_later_copies(spark.createDataFrame(rows, "id long, hash string, part string"), "id", "hash", "copy", "n")
    found = {(r["part"], r["copy"]): r["n"] for r in counted.groupBy("part", "copy").agg(F.sum("n").alias("n")).collect()}
    assert found == {("a", False): 3, ("a", True): 1, ("b", True): 1, ("b", False): 2, (None, False): 1}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_document_audit_equals_its_sql(spark, folder):
    path = data_dir(folder)
    con = duck_for(path)
    for table in ("documents", "labels"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(path, table)}.parquet')")
    assert_same_rows(document_filter_audit(spark, path), con, DOCUMENT_FILTER_AUDIT_SQL)
