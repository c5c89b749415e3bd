"""The stages from raw documents to packed sequences, on made-up documents."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline

WORDS = "river stone light walks seven garden shadow letter hollow winter bread morning window quiet harbour lantern".split()
# Extra columns with names that stages could use themselves.
EXTRA = ["_row", "_rest", "_id", "_digest", "_quality", "copies", "row", "spans"]


def _prose(rng: random.Random, words: int) -> str:
    return " ".join(f"{rng.choice(WORDS)}{rng.randrange(400)}" if i % 9 else "The" for i in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(21)
    good = [_prose(rng, rng.randint(60, 200)) + "." for _ in range(120)]
    passage, item = _prose(rng, 60), _prose(rng, 30)
    texts = good + ["$$$ 777 !!!\n### 999 !!!\n" * rng.randint(3, 9) for _ in range(60)]
    texts += [good[0], good[0], good[1] + " end", f"{good[2]} {passage}", f"{good[3]} {passage}", item, None, ""]
    rows = [(i, t, "en", "s", len(t or ""), *["x"] * len(EXTRA)) for i, t in enumerate(texts)] + [(None, good[4], None, None, None, *["x"] * len(EXTRA))]
    path = str(tmp_path_factory.mktemp("tables"))
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{c}` string" for c in EXTRA)
    spark.createDataFrame(rows, schema).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 120)) for i in range(180)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_takes_effect(spark, folder):
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, folder)
        assert result.columns == docs.columns
        docs = spark.createDataFrame(result.collect(), docs.schema)
        kept[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    bad, junk = set(range(120, 180)), kept["quality"]
    assert not bad & set(junk) and set(range(120)) <= set(junk)
    assert not {180, 181} & set(kept["near_duplicates"]) and set(range(5, 120)) <= set(kept["near_duplicates"])
    assert len(kept["repeated_passages"][184]) < len(kept["near_duplicates"][184]) - 200
    assert 185 in kept["repeated_passages"] and 185 not in kept["benchmark_passages"]


def test_whole_pipeline_packs_what_is_left(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert not {p["doc_id"] for p in pieces} & {*range(120, 182), 185}
    assert {p["doc_id"] for p in pieces} >= set(range(5, 120))
    assert all(len(np.frombuffer(p["token_ids"], "<u4")) == p["length"] for p in pieces)
