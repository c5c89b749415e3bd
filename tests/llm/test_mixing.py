"""The mix of sources: its targets, its order, and that every word taken exists."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tablewash.llm import mixing
from tablewash.llm.mixing import mix_documents

SCHEMA = "doc_id long, text string, source string, size long, slot string"


def _rows() -> list[tuple]:
    """Made-up documents: one source holds most words, one is tiny, and some have no words."""
    rng = random.Random(8)
    words = ["river", "stone", "Über", "x"]
    text = lambda n: rng.choice(["", " ", "\n"]) + "".join(rng.choice(words) + rng.choice([" ", "\t ", "\r\n", "\x0b"]) for _ in range(n))
    rows = [(i, text(rng.randint(1, 60)), "big" if i % 3 else rng.choice(["a", "b", "é", None]), 1, "x") for i in range(400)]
    rows += [(500, text(4000), "a", 1, "x"), (501, "one", "tiny", 1, "x"), (502, None, "big", 1, "x"), (503, "", "void", 1, "x"), (504, " \t", "b", 1, "x")]
    return rows + [(None, "no id here", "b", 1, "x")] * 3 + [rows[5]] * 4


def _targets(sizes: dict, weights: list[float], share: float, most: float) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full: set = set()
    while True:
        rest = share * sum(sizes.values()) - sum(most * sizes[s] for s in full)
        total = sum(weight[s] for s in names if s not in full)
        found = {s: most * sizes[s] if s in full else rest * weight[s] / total for s in names}
        over = {s for s in names if s not in full and found[s] > most * sizes[s]}
        if not over:
            return found
        full |= over


@pytest.mark.parametrize("block,chunk,bucket", [(1024, 1 << 16, 10_000), (16, 50, 20)])
def test_mix_takes_its_targets_evenly(spark, monkeypatch, block, chunk, bucket):
    for name, value in (("BLOCK_WORDS", block), ("SLOTS_PER_CHUNK", chunk), ("ROWS_PER_BUCKET", bucket)):
        monkeypatch.setattr(mixing, name, value)
    rows = _rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    mix = mix_documents(docs.repartition(7), [3, 1, 2], 1.5, 2).collect()
    count = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    sizes: Counter = Counter()
    for _, text, source, *_ in rows:
        sizes[source] += count(text)
    targets = _targets(sizes, [3, 1, 2], 1.5, 2)

    uses, by_row, slots, given = Counter(), Counter(), defaultdict(list), Counter()
    for r in mix:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(targets[r["source"]])
        by_row[r["doc_id"], r["source"], r["copy"], r["size"]] += r["words"]
        given[r["source"]] += r["words"]
        if r["slot"] is not None:
            slots[r["slot"]].append((r["place"], r["words"], r["source"]))
            uses.update((r["doc_id"], r["size"], r["copy"], w) for w in range(r["start"], r["start"] + r["words"]))
            assert r["start"] + r["words"] <= r["size"]
    assert Counter((i, s, n) for i, s, _, n in by_row) == Counter((i, s, count(t)) for i, t, s, *_ in rows)
    assert max(uses.values()) <= 2
    assert all(given[s] == int(targets[s] + 1e-6) for s in sizes)
    for parts in slots.values():  # one source fills a slot, without gaps
        at = 0
        for place, words, source in sorted(parts, key=lambda p: p[0]):
            assert place == at and source == parts[0][2]
            at += words
        assert at <= block
    if block == 16:  # in any long run of slots, each source has about its share
        order = [slots[s][0][2] for s in sorted(slots)]
        third = len(order) // 3
        for source, n in Counter(order).items():
            assert all(abs(order[at : at + third].count(source) - n / 3) < 8 for at in (0, third, 2 * third))
    again = mix_documents(docs.repartition(3, "text"), [3, 1, 2], 1.5, 2).collect()
    assert sorted(map(str, again)) == sorted(map(str, mix))


def test_odd_mixes(spark):
    docs = spark.createDataFrame(_rows(), SCHEMA)
    assert mix_documents(docs.limit(0), [1]).count() == 0
    empty = mix_documents(docs.filter("doc_id IN (502, 503)"), [1]).collect()
    assert {(r["doc_id"], r["slot"], r["words"]) for r in empty} == {(502, None, 0), (503, None, 0)}
    whole = defaultdict(int)
    for r in mix_documents(docs, [1, 5]).collect():
        whole[r["doc_id"], r["copy"], r["size"]] += r["words"]
    assert all(words == size for (_, _, size), words in whole.items())  # each word once
    with pytest.raises(ValueError):
        mix_documents(docs, [1, 0])
