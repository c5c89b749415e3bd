"""Fuzzy matching equals a brute-force all-pairs version, on real tables and built cases."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablewash.functions.similarity import indel_ratio, lcs, weighted_ratio
from tablewash.operators import matching
from tablewash.plans import raw_catalog
from tests.conftest import data_dir


def _key(name: str) -> str:
    return " ".join(sorted(name.split()))


def brute_best_rows(rows, threshold=85.0, k=5):
    """{name: [(rank, row_id, match_name, score)]} by comparing every name with every row."""
    by_key: dict[str, list[tuple[int, str]]] = {}
    for rid, name in rows:
        if name is not None:
            by_key.setdefault(_key(name), []).append((rid, name))
    keys = list(by_key)
    out = {}
    for name in {n for _, n in rows if n is not None}:
        qk = _key(name)
        cands = []
        for tk in keys:
            s = indel_ratio(qk, tk)
            if 200 * lcs(qk, tk) >= threshold * (len(qk) + len(tk)):
                cands += [(-s, rid, n) for rid, n in by_key[tk]]
        cands.sort(key=lambda c: (c[0], c[1]))
        out[name] = [(i + 1, rid, n, -s) for i, (s, rid, n) in enumerate(cands[:k])]
    return out


def brute_canonical(rows, threshold=85.0, k=5):
    best = brute_best_rows(rows, threshold, k)
    result = {}
    for name, cands in best.items():
        names = [n for _, _, n, _ in cands]
        result[name] = Counter(names).most_common(1)[0][0]
    return result


def spark_best_rows(spark, rows, threshold=85.0, k=5):
    df = spark.createDataFrame(rows, "row_id bigint, name string")
    got = {}
    for r in matching.similarity_join(df, "name", "row_id", threshold, k).collect():
        got.setdefault(r["name"], []).append((r["rank"], r["match_row_id"], r["match_name"], r["score"]))
    return {n: sorted(v) for n, v in got.items()}


def _same(got, exp):
    assert set(got) == set(exp)
    for name in exp:
        g = [(a, b, c, round(d, 9)) for a, b, c, d in got[name]]
        e = [(a, b, c, round(d, 9)) for a, b, c, d in exp[name]]
        assert g == e, (name, g, e)


# Cases worked by hand: rows in the order given; A is 'northwind', B is 'northwinds'.
A, B = "northwind", "northwinds"
VOTE_CASES = [
    ([A, A, B], {A: A, B: A}),
    ([A, B], {A: A, B: B}),
    ([A, A, A, B, B], {A: A, B: A}),
    ([A] * 9 + [B] * 3, {A: A, B: B}),
    (["red fox", "fox red"], {"red fox": "red fox", "fox red": "red fox"}),
    (["", ""], {"": ""}),
    (
        ["abcdefgh"] * 3 + ["abcdefghij"] * 2 + ["abcdefghijkl"],
        {"abcdefgh": "abcdefgh", "abcdefghij": "abcdefghij", "abcdefghijkl": "abcdefghij"},
    ),
]


@pytest.mark.parametrize("names,expected", VOTE_CASES)
def test_vote_worked_cases(spark, names, expected):
    rows = [(i + 1, n) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, "row_id bigint, name string")
    got = {r["name"]: r["canonical"] for r in matching.canonical_name_mapping(df, "name", "row_id").collect()}
    assert got == expected
    assert brute_canonical(rows) == expected


def test_similarity_join_random_names_match_brute_force(spark):
    rng = random.Random(7)
    stems = ["harbor", "harbour", "light", "lite", "north", "wind", "winds", "ab", "abc", "x"]
    rows = []
    for i in range(400):
        words = rng.sample(stems, rng.randint(0, 3))
        name = " ".join(words)
        if rng.random() < 0.3 and name:
            pos = rng.randrange(len(name))
            name = name[:pos] + rng.choice("aeiorst") + name[pos + 1:]
        rows.append((rng.randrange(10**9), name if rng.random() > 0.05 else None))
    rows = list({r[0]: r for r in rows}.values())
    _same(spark_best_rows(spark, rows), brute_best_rows(rows))
    for threshold in (67.0, 95.0, 50.0):
        _same(spark_best_rows(spark, rows, threshold, 3), brute_best_rows(rows, threshold, 3))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_company_resolution_matches_brute_force(spark, folder):
    path = data_dir(folder)
    names = raw_catalog.normalize_company_names(spark, path).select("row_id", "company_norm").collect()
    rows = [(r[0], r[1]) for r in names]
    got = {}
    for r in raw_catalog.similar_company_rows(spark, path).collect():
        got.setdefault(r["name"], []).append((r["rank"], r["match_row_id"], r["match_name"], r["score"]))
    _same({n: sorted(v) for n, v in got.items()}, brute_best_rows(rows))
    canonical = brute_canonical(rows)
    resolved = raw_catalog.canonicalize_company_names(spark, path).collect()
    assert len(resolved) == len(rows)
    for r in resolved:
        if r["company_norm"] is None:
            assert r["canonical_company"] is None
        else:
            assert r["canonical_company"] == canonical[r["company_norm"]]


def test_similarity_join_plan_has_no_cartesian_product(spark):
    df = spark.createDataFrame([(1, "a b"), (2, "b a"), (3, "c")], "row_id bigint, name string")
    plan = matching.similarity_join(df, "name", "row_id")._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_vocabulary_scores_of_worked_cases():
    assert weighted_ratio("pg-13", "g") == pytest.approx(90.0)
    assert weighted_ratio("pg-13", "pg13") == pytest.approx(88.888888, abs=1e-5)
    assert weighted_ratio("roten", "rotten") == pytest.approx(90.909090, abs=1e-5)
    assert weighted_ratio("certified fresh", "certified-fresh") == pytest.approx(93.333333, abs=1e-5)
    assert weighted_ratio("uprigth", "upright") == pytest.approx(85.714285, abs=1e-5)


def test_match_vocabulary_worked_cases(spark):
    vocab = ["g", "nc17", "nr", "pg", "pg13", "r"]
    df = spark.createDataFrame([(1, "pg-13"), (2, "nc-17"), (3, "unrated"), (4, "xx"), (5, None), (6, " r")], "id int, v string")
    got = {r["id"]: r["v"] for r in matching.match_vocabulary(df, "v", vocab).collect()}
    assert got == {1: "g", 2: "nc17", 3: "nr", 4: "nr", 5: "nr", 6: "r"}
    statuses = spark.createDataFrame([(1, "roten"), (2, "certified fresh"), (3, "frresh")], "id int, v string")
    got = {r["id"]: r["v"] for r in matching.match_vocabulary(statuses, "v", ["rotten", "fresh", "certified-fresh", "nr"]).collect()}
    assert got == {1: "rotten", 2: "certified-fresh", 3: "fresh"}


def test_vocabulary_match_on_catalog(spark):
    out = raw_catalog.match_content_rating(spark, data_dir("sf0.01"))
    assert out.filter(F.col("content_rating").isNull()).count() == 0
    vocab = {"g", "nc17", "nr", "pg", "pg13", "r"}
    assert {r[0] for r in out.select("content_rating").distinct().collect()} <= vocab


def test_vocabularies_in_one_pass_equal_one_at_a_time(spark):
    from tablewash.sources.tables import read_table, terms_by_role

    path = data_dir("odd")
    cols = ["content_rating", "tomatometer_status", "audience_status"]
    vocab = terms_by_role(read_table(spark, path, "cleaning_terms"), cols)
    raw = read_table(spark, path, "movie_records").select("row_id", *[F.lower(c).alias(c) for c in cols])
    together = {r["row_id"]: tuple(r[c] for c in cols) for r in matching.match_vocabularies(raw, vocab).collect()}
    single = raw
    for c in cols:
        single = matching.match_vocabulary(single, c, vocab[c])
    assert together == {r["row_id"]: tuple(r[c] for c in cols) for r in single.collect()}


@pytest.mark.parametrize("threshold", [30.0, 60.0, 70.0, 85.0, 100.0])
def test_names_sharing_most_text_match_brute_force(spark, threshold):
    # Made-up names sharing most pieces, some of them long and some with repeated letters.
    rng = random.Random(11)
    stems = ["acme", "acne", "acmes", "cme", "me co", "acme co", "mea", "", "aaaaaa", "éa"]
    rows = [(i, rng.choice(stems) + rng.choice(["", " x", "s", " co"])) for i in range(1, 121)]
    for i in range(121, 200):
        long = list("the very long name of a company that nobody ever shortens"[: rng.randint(34, 57)])
        for _ in range(rng.randint(0, 6)):
            long[rng.randrange(len(long))] = rng.choice(["", "a", "zz"])
        rows.append((i, "".join(long)))
    _same(spark_best_rows(spark, rows, threshold, 3), brute_best_rows(rows, threshold, 3))
    df = spark.createDataFrame(rows, "row_id bigint, name string")
    mapping = matching.canonical_name_mapping(df, "name", "row_id", threshold)
    assert {r["name"]: r["canonical"] for r in mapping.collect()} == brute_canonical(rows, threshold)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_company_resolution_summary_agrees_with_brute_force(spark, folder):
    path = data_dir(folder)
    rows = [(r[0], r[1]) for r in raw_catalog.normalize_company_names(spark, path).select("row_id", "company_norm").collect()]
    raw = {r[0] for r in raw_catalog.records(spark, path).select("production_company").collect() if r[0] is not None}
    canonical = brute_canonical(rows)
    names = [n for _, n in rows if n is not None]
    (got,) = raw_catalog.company_resolution_summary(spark, path).collect()
    assert got["distinct_raw"] == len(raw)
    assert got["distinct_normalized"] == len(set(names))
    assert got["distinct_resolved"] == len({canonical[n] for n in names}) <= got["distinct_normalized"]
    assert got["rows_renamed"] == sum(1 for n in names if canonical[n] != n)


def test_crowded_names_stop_searching_early(spark):
    # Made-up spellings of a few long names: each has more than five very close neighbours.
    rng = random.Random(5)
    stems = ["northern harbour light company", "western mountain river pictures", "southern valley meadow studio"]
    rows = []
    for i in range(300):
        name = list(rng.choice(stems))
        for _ in range(rng.randint(0, 2)):
            name[rng.randrange(len(name))] = rng.choice("aeiou")
        rows.append((i, "".join(name)))
    _same(spark_best_rows(spark, rows), brute_best_rows(rows))
    names = spark.createDataFrame({(_key(n), len(n), 1) for _, n in rows}, "key string, len int, n_rows long")
    all_pairs = matching.similar_key_pairs(names, 85.0).count()
    assert matching._pairs_with_falling_threshold(names, 85.0, 5).count() < 0.6 * all_pairs


def test_long_vocabulary_gives_what_a_list_gives(spark, monkeypatch):
    # Made-up labels and terms with ties, repeats and a null on both sides.
    rng = random.Random(4)
    words = ["drama", "dramas", "comedy", "dark comedy", "action", "sci-fi", "pg-13", "g", "", "war"]
    terms = [(i, rng.choice(words) + rng.choice(["", "s", " film", "x"])) for i in range(60)]
    labels = spark.createDataFrame([(i, rng.choice(words) + rng.choice(["", "z", " s"])) for i in range(80)] + [(99, None)], "id int, label string")
    table = spark.createDataFrame(terms + [(60, None)], "position int, term string")
    expected = matching.match_vocabulary(labels, "label", [t for _, t in terms], score_col="score").collect()
    for per_task in (1000, 7):
        monkeypatch.setattr(matching, "TERMS_PER_TASK", per_task)
        monkeypatch.setattr(matching, "VALUES_PER_TASK", per_task)
        assert sorted(matching.match_term_table(labels, "label", table, score_col="score").collect()) == sorted(expected)
