"""Trained models judged on held-out documents, and the vector and URL operators by brute force."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewash.llm.common import is_held_out
from tablewash.llm.components import connected_components
from tablewash.llm.embeddings import MIN_COSINE, codewords_for, exceeded_filters, link_vectors
from tablewash.llm.language import document_languages, identify_language, train_language_model
from tablewash.llm.quality import document_quality, fit_line_chain, keep_good_documents, score_quality, score_texts
from tablewash.llm.url_filters import filter_captures
from tests.conftest import data_dir


def test_held_out_languages_are_recognised(spark):
    path = data_dir("sf0.01")
    found = document_languages(spark, path)
    assert found.count() == spark.read.parquet(f"{path}/documents.parquet").count()
    truth = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "lang").filter("lang IS NOT NULL")
    judged = found.filter("held_out AND lang_pred <> 'und'").join(truth, "doc_id")
    assert judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.93


def test_language_of_odd_texts(spark):
    rows = [(i, t, lang, "x") for i, (t, lang) in enumerate([("the cat and the dog", "en"), ("le chat et le chien", "fr")] * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, language string")
    model = train_language_model(docs)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, "the dog"), (5, "le chien" * 200_000)], "doc_id long, text string")
    found = {r["doc_id"]: r["language"] for r in identify_language(odd, model).collect()}
    assert [found[i]["lang_pred"] for i in range(1, 6)] == ["und", "und", "und", "en", "fr"]
    assert all(0 <= r["score"] <= 1 for r in found.values())
    nothing = identify_language(odd, train_language_model(docs.limit(0)))
    assert {r["language"]["lang_pred"] for r in nothing.collect()} == {"und"}


def test_quality_of_held_out_documents(spark):
    path = data_dir("sf0.01")
    found = document_quality(spark, path)
    truth = spark.read.parquet(f"{path}/labels.parquet").filter("quality IS NOT NULL").select("doc_id", "quality")
    rows = found.filter("held_out").join(truth, "doc_id").select("quality", "score").collect()
    good, bad = ([r["score"] for r in rows if r["quality"] == q] for q in (1, 0))
    ahead = np.mean([(g > b) + 0.5 * (g == b) for g in good for b in bad])
    assert ahead > 0.85
    assert found.filter("score IS NULL OR score < 0 OR score > 1").count() == 0


def test_line_chain_gradient_reaches_the_labels():
    good, bad = "A calm line of prose.\nAnother one follows it.", "$$$ 777 !!!\n### 999 !!!"
    model = fit_line_chain([good, bad] * 10, np.array([1, 0] * 10))
    scores = score_texts([good, bad, ""], model)
    assert scores[0] > 0.9 and scores[1] < 0.1 and 0 <= scores[2] <= 1


def test_quality_stage_keeps_columns_and_odd_rows_run(spark, tmp_path):
    rows = [(i, None if i == 7 else "$$$ 1 !!!" if i % 2 else "A calm line of prose.", None, "x") for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    spark.createDataFrame([(i, 1 - i % 2) for i in range(80)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = keep_good_documents(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} - {7} == set(range(0, 80, 2))
    assert score_quality(docs.limit(0).drop("score"), {"constant": 0.5}).count() == 0


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((60, 32))
    vectors = np.concatenate([centres, centres[rng.integers(0, 60, 500)] + rng.standard_normal((500, 32)) * rng.uniform(0.05, 0.5, (500, 1))])
    rows = [(i, v.astype(np.float32).tolist(), 0) for i, v in enumerate(vectors)]
    rows += [(600 + i, rows[3][1], 1) for i in range(30)]  # exact copies
    odd = [None, [], [0.0] * 32, [1.0, None] * 16, [float("nan")] * 32, [float("inf")] * 32, [1.0, 2.0]]
    rows += [(700 + i, v, None) for i, v in enumerate(odd)]
    found = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, node int").repartition(6))
    usable = np.array([v for i, v, _ in rows if i < 700], np.float64)
    ids = np.array([i for i, _, _ in rows if i < 700])
    usable /= np.linalg.norm(usable, axis=1, keepdims=True)
    close = usable @ usable.T >= 0.9
    np.fill_diagonal(close, False)
    root = ids.copy()
    while True:
        lower = np.minimum(root, np.where(close, root, 1 << 30).min(axis=1))
        if (lower == root).all():
            break
        root = lower
    result = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found.collect()}
    assert len(result) == len(rows)
    assert all(result[700 + i] == (0, 700 + i) for i in range(len(odd)))
    links = close.sum(axis=1)
    assert all(result[i][0] <= n for i, n in zip(ids.tolist(), links.tolist()))  # none below the bar
    assert sum(result[i][0] for i in ids.tolist()) >= 0.995 * links.sum()
    assert np.mean([result[i][1] == r for i, r in zip(ids.tolist(), root.tolist())]) > 0.99


@pytest.mark.parametrize("size", [1, 2, 3, 4, 6, 16, 64])
@pytest.mark.parametrize("total", [10_000, 10_000_000])
def test_close_vectors_share_a_filter(size, total):
    """Pairs just at the least cosine, for short and long vectors and small and large tables."""
    rng = np.random.default_rng(3)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    a, turned = unit(rng.standard_normal((1000, size))), rng.standard_normal((1000, size))
    b = a if size == 1 else MIN_COSINE * a + (1 - MIN_COSINE**2) ** 0.5 * unit(turned - (a * turned).sum(axis=1, keepdims=True) * a)
    codewords = codewords_for(total, size)
    filters = [set(zip(*(x.tolist() for x in exceeded_filters(v, codewords)))) for v in (a, b)]
    assert len({row for row, _ in filters[0] & filters[1]}) > 990
    assert len(filters[0]) < 300 * 1000


def test_components_of_a_chain_a_star_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 100)] + [(500, 200 + i) for i in range(50)] + [(300, 300), (None, 7), (9, 8)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b")
    expected = {i: 1 for i in range(2, 101)} | {i: 200 for i in [500, *range(201, 250)]}
    assert {r["node"]: r["component"] for r in found.collect()} == expected


@pytest.fixture(scope="module")
def block_list(spark):
    day = lambda n: dt.date(2025, 1, n)
    rows = [
        ("a.org", None, "block", day(5)), ("a.org", None, "allow", day(10)), ("a.org", None, "block", day(20)),
        ("b.org", "/ads/", "block", day(1)), ("b.org", "/ads/", "allow", day(1)), ("C.org", None, "allow", day(1)),
        (None, None, "block", day(1)), ("d.org", None, "block", None),
    ]
    return spark.createDataFrame(rows, "domain string, path_prefix string, action string, dated date")


def test_url_filters_judge_as_of_the_fetch(spark, block_list):
    cases = [  # url, day, blocked
        ("http://a.org/x", 4, False), ("http://a.org/x", 5, True), ("https://www.A.org", 9, True), ("http://a.org", 10, False),
        ("http://u:p@a.org:80/", 21, True), ("http://ba.org/", 6, False), ("http://b.org/ads/1", 2, True), ("http://b.org/adsense", 2, False),
        ("http://c.org/", 2, False), ("http://d.org/", 2, False), ("no url", 6, False), (None, 6, False), ("http://a.org/", None, False),
    ]
    rows = [(i, url, day and dt.date(2025, 1, day), "x") for i, (url, day, _) in enumerate(cases)]
    captures = spark.createDataFrame(rows + rows[:1], "page_id long, url string, fetched date, domain string")
    found = filter_captures(captures, block_list, "page_id", "url", "fetched").collect()
    assert len(found) == len(cases) + 1
    assert {r["page_id"]: r["blocked"] for r in found} == {i: c[2] for i, c in enumerate(cases)}
