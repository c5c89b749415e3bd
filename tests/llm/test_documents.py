"""Operators on whole texts against brute-force versions, on small rows built here.

Every table holds odd rows too: null and empty texts, repeated rows, texts without words, a
long text, and an extra column whose name the operators use themselves.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablewash.llm import repeats
from tablewash.llm.decontamination import drop_contaminated, find_contamination
from tablewash.llm.packing import LexicalIndex, WordIds, document_sequences, pack_documents, pack_shard
from tablewash.llm.repeats import document_repeats, remove_repeats
from tablewash.llm.sharding import shard_documents
from tablewash.llm.simhash import keep_one_of_each_group, near_fingerprints, simhash_groups
from tablewash.llm.token_counts import count_tokens

SCHEMA = "doc_id long, text string, id string, row long, group string"
WORDS = "river stone Über light 42 walks naïve don't seven, garden. shadow 東京 letter hollow winter old-time bread".split(" ")


def _sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(words))


def _texts() -> list[tuple[int, str | None]]:
    """Made-up documents with shared passages, exact and near copies and odd rows."""
    rng = random.Random(7)
    passage, base = _sentence(rng, 30), _sentence(rng, 200)
    near = base.split(" ")
    near[50] = "changed"
    texts = [_sentence(rng, rng.randint(1, 120)) for _ in range(60)]
    texts += [f"{_sentence(rng, 20)} {passage} {_sentence(rng, 20)}" for _ in range(12)]
    texts += [base, base, " ".join(near), base + " end", "ab" * 200, "é" * 120, "x" + "é" * 100]
    texts += [None, "", " \t\n", "...", "<|endoftext|> of <|startoftext|>", "a\x1cb\x85c  d e Σίσυφος ΟΔΟΣ", _sentence(rng, 9000)]
    rng.shuffle(texts)
    return list(enumerate(texts, 1))


@pytest.fixture(scope="module")
def rows() -> list[tuple[int, str | None]]:
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1, None) for i, t in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def folder(docs, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    docs.write.parquet(f"{path}/documents.parquet")
    return str(path)


def _roots(nodes, links) -> dict:
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("common_anchor", [repeats.COMMON_ANCHOR, 3])
def test_repeats_equal_a_scan_of_all_windows(spark, rows, folder, monkeypatch, common_anchor):
    monkeypatch.setattr(repeats, "COMMON_ANCHOR", common_anchor)
    monkeypatch.setattr(repeats, "COUNTED_SHARE", 1)
    first: dict[bytes, int] = {}
    for doc, text in rows:
        data = (text or "").encode()
        for at in range(len(data) - 49):
            first.setdefault(data[at : at + 50], doc)
    expected = {}
    for doc, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 49):
            if first[data[at : at + 50]] < doc:
                gone[at : at + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected[doc] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest())
    found = {r["doc_id"]: tuple(r)[1:] for r in document_repeats(spark, folder).collect()}
    assert found == expected
    assert sum(n > 0 for _, n, _, _ in expected.values()) > 12


def test_a_passage_found_everywhere_is_dealt_over_many_groups(spark, monkeypatch):
    monkeypatch.setattr(repeats, "COMMON_ANCHOR", 100)
    monkeypatch.setattr(repeats, "COUNTED_SHARE", 1)
    rng = random.Random(19)
    texts = [(i, i, f"{rng.getrandbits(160):x} {'one passage that all of them have, word for word, to its end'} {rng.getrandbits(160):x}".encode()) for i in range(400)]
    docs = spark.createDataFrame(texts, "row long, doc long, text binary").withColumn("bucket", F.col("row") % 4)
    common = repeats._common_anchors(docs, 50)
    shared = repeats._shared_anchors(docs, 50, 1, 4)
    packed = docs.select("bucket", "row", "doc", repeats._packed(F.col("text")).alias("packed"))
    stretches = repeats._suspect_stretches(packed, shared, 50, 16, common).filter("stretches IS NOT NULL")
    found = [r["n"] for r in stretches.groupBy("group").agg(F.sum(F.octet_length("rows")).alias("n")).collect()]
    assert len(found) == 16 and max(found) < 2 * sum(found) / 16


def test_removed_repeats_leave_valid_text_and_all_rows(docs, rows, empty):
    rest = remove_repeats(docs.unionAll(docs.filter("doc_id = 1")))
    assert rest.columns == docs.columns
    found = rest.collect()
    assert len(found) == len(rows) + 1
    assert all("�" not in (r["text"] or "") for r in found)
    assert {r["doc_id"] for r in found if r["text"] is None} == {i for i, t in rows if t is None}
    assert remove_repeats(empty).count() == 0


def _fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_all_pairs(docs, rows, empty):
    prints = {i: _fingerprint(t) for i, t in rows}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    root = _roots(prints, links)
    found = {r["doc_id"]: (r["fingerprint"] & (1 << 64) - 1, r["component_id"]) for r in simhash_groups(docs).collect()}
    assert found == {i: (prints[i], root[i]) for i in prints}
    assert len(links) > 3
    assert simhash_groups(empty).count() == 0


def test_fingerprints_in_chains_and_dense_groups_connect(spark):
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(300)}
    for start in list(values)[:20]:  # chains of up to three changed bits a step
        for _ in range(15):
            for bit in rng.sample(range(64), rng.randint(1, 3)):
                start ^= 1 << bit
            values.add(start)
    values |= {(1 << 63) | low for low in range(256)}
    nodes = dict(enumerate(sorted(values)))
    expected = _roots(nodes, [(a, b) for a in nodes for b in nodes if a < b and (nodes[a] ^ nodes[b]).bit_count() <= 3])
    signed = [(v - (1 << 64) if v >> 63 else v, n) for n, v in nodes.items()]
    found = near_fingerprints(spark.createDataFrame(signed, "fingerprint long, node long")).collect()
    assert _roots(nodes, [(r["a"], r["b"]) for r in found]) == expected


def test_one_document_of_each_group_stays(spark, docs, rows):
    kept = keep_one_of_each_group(spark, docs, "")
    groups = {r["doc_id"]: r["component_id"] for r in simhash_groups(docs).collect()}
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(groups.values()))


def test_one_row_stays_of_repeated_rows_and_null_ids(spark):
    rng = random.Random(13)
    a, b, c, d = (_sentence(rng, 80) for _ in range(4))
    rows = [(1, a), (1, a), (None, a), (2, b), (2, c), (None, d), (None, d)]
    kept = keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, a), (2, b), (2, c), (None, d)], key=str)


def _words(text: str | None) -> list[str]:
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def test_contamination_equals_a_scan_for_every_window(spark, rows, docs, empty):
    rng = random.Random(5)
    long_texts = [t for _, t in rows if t and len(_words(t)) > 40]
    items = [(i, " ".join(_words(t)[5:25])) for i, t in enumerate(long_texts[:8])]
    items += [(20, "Shadow, LETTER"), (21, items[0][1]), (22, None), (23, "?!"), (24, _sentence(rng, 40)), (3, "walks light garden")]
    windows = defaultdict(set)
    for item, text in items:
        words = _words(text)
        for at in range(max(1, len(words) - 12)) if words else []:
            windows[tuple(words[at : at + 13])].add(str(item))
    expected = {}
    for doc, text in rows:
        words, hit, found = _words(text), set(), set()
        for n in {len(w) for w in windows}:
            for at in range(len(words) - n + 1):
                if tuple(words[at : at + n]) in windows:
                    hit.update(range(at, at + n))
                    found |= windows[tuple(words[at : at + n])]
        expected[doc] = (len(words), len(hit), sorted(found))
    benchmark = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, window long")
    result = find_contamination(docs, benchmark)
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], list(r["item_ids"])) for r in result.collect()} == expected
    assert find_contamination(docs.unionAll(docs), benchmark).count() == 2 * len(rows)
    assert find_contamination(empty, benchmark).count() == 0
    assert {r["n_hit"] for r in find_contamination(docs, benchmark.limit(0)).collect()} == {0}


def test_clean_documents_stay(spark, docs, rows, tmp_path):
    target = next(t for _, t in rows if t and 60 < len(_words(t)) < 110)
    spark.createDataFrame([(1, " ".join(_words(target)[:20]))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = drop_contaminated(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert {i for i, _ in rows} - {r["doc_id"] for r in kept.collect()} == {i for i, t in rows if t == target}


def test_contaminated_rows_go_whatever_their_id(spark, tmp_path):
    rng = random.Random(17)
    item, clean = _sentence(rng, 20), _sentence(rng, 60)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(None, item), (None, clean), (5, item), (5, clean), (6, None)], "doc_id long, text string")
    kept = drop_contaminated(spark, docs, str(tmp_path)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(None, clean), (5, clean), (6, None)], key=str)


def test_token_counts_equal_the_tokenizer(docs, rows, empty):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = {i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in rows}
    found = count_tokens(docs).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in found} == expected
    assert all(r["over_limit"] == (r["n_tokens"] > 1024) for r in found)
    assert count_tokens(empty).count() == 0


def test_packed_pieces_give_back_every_token(spark, docs, rows, empty, folder):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = pack_documents(docs, size=256).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append((p["offset"], p["length"]))
    assert set(by_doc) == {i for i, _ in rows}
    for doc, text in rows:
        ids, at = tokenizer.encode(text or "", add_special_tokens=False).ids + [2], 0
        for p in sorted(by_doc[doc], key=lambda p: p["start"]):
            part = np.frombuffer(p["token_ids"], "<u4").tolist()
            assert (p["start"], p["doc_tokens"], part) == (at, len(ids), ids[at : at + p["length"]])
            at += p["length"]
        assert at == len(ids)
    lengths = []
    for spans in by_sequence.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at and length > 0
            at += length
        lengths.append(at)
    assert sorted(lengths)[1:] == [256] * (len(lengths) - 1)
    assert pack_documents(empty).count() == 0
    for p in document_sequences(spark, folder).filter("start = 0 AND length = doc_tokens").collect():
        ids = tokenizer.encode(dict(rows)[p["doc_id"]] or "", add_special_tokens=False).ids + [2]
        assert p["ids_crc32"] == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))


def test_related_documents_share_sequences_across_many_shards(spark):
    rng = random.Random(11)
    words = ["".join(rng.choices("bdfgklmnprstvz", k=3)) + str(i) for i in range(600)]
    # Made-up texts: 30 subjects with 20 words of their own, mixed with words that all share.
    texts = [(i, " ".join(rng.choices(words[i % 30 * 20 :][:20], k=20) + rng.choices(WORDS, k=20))) for i in range(600)]
    pieces = pack_documents(spark.createDataFrame(texts, "doc_id long, text string"), size=512, shard_tokens=6000).collect()
    subjects = defaultdict(list)
    for p in pieces:
        subjects[p["sequence_id"]].append(p["doc_id"] % 30)
    assert len({s >> 32 for s in subjects}) > 5
    alike = sum(max(map(found.count, found)) for found in subjects.values())
    assert alike > 0.7 * len(pieces)
    # Equal texts can't be told apart and still spread over shards of bounded size.
    same = pack_documents(spark.createDataFrame([(i, texts[0][1]) for i in range(300)], "doc_id long, text string"), shard_tokens=6000)
    assert same.selectExpr("count(distinct sequence_id >> 32)", "count(distinct doc_id)").first()[0:2] >= (4, 300)


def test_every_term_of_a_seed_counts():
    seed, weak = np.arange(100), np.array([99])
    idf = np.linspace(9, 1, 200)
    scores = LexicalIndex([seed, weak, *[np.array([150 + i]) for i in range(40)]], idf, 10).scores(0)
    assert scores[1] > 0 and not scores[2:].any()


def test_word_ids_survive_a_full_cache(rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    small = WordIds(tokenizer, max_cached=3)
    for _, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert small.encode(text) == b"".join(i.to_bytes(small.dtype.itemsize, "little") for i in ids)


def test_shards_keep_equal_texts_together_and_slots_gapless(docs, rows, empty):
    found = shard_documents(docs.unionAll(docs.filter("doc_id < 4")), 7).collect()
    texts = dict(rows)
    shard_of, slots, sizes = defaultdict(set), defaultdict(list), defaultdict(int)
    for r in found:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 16, zlib.crc32(data))
        shard_of[data].add(r["shard"])
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
    assert len(found) == len(rows) + 3
    assert all(len(s) == 1 for s in shard_of.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    # The long text alone is over an even share; the others even out what it leaves.
    rest = sorted(sizes.values())[:-1]
    assert set(sizes) == set(range(7)) and max(rest) < 2 * min(rest)
    assert shard_documents(empty, 7).count() == 0


def test_rare_characters_have_the_tokenizers_own_ids(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # Letters of all ages, unassigned ones, marks and emoji, each within a word and alone.
    chars = [chr(i) for i in [*range(128, 0xD800, 37), *range(0xE000, 0x34000, 211), 0x1C89, 0xA7CB, 0x0C5C, 0x0558, 0x1F600]]
    texts = [f"Ab{c}c {c} xyz" for c in chars]
    packed = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id", "start").collect()
    found = defaultdict(list)
    for p in packed:
        found[p["doc_id"]] += np.frombuffer(p["token_ids"], "<u4").tolist()
    assert all(found[i] == tokenizer.encode(t, add_special_tokens=False).ids + [2] for i, t in enumerate(texts))


def test_windows_take_the_highest_scores_of_the_index():
    """The BM25 scores and the order of packing against their definitions."""
    rng = np.random.default_rng(2)
    docs = [rng.integers(0, 60, rng.integers(1, 40)) for _ in range(150)]
    idf, mean = rng.random(60) * 5, 20.0
    index = LexicalIndex(docs, idf, mean)

    def score(seed: int, doc: int) -> float:
        found = 0.0
        for t in set(docs[seed].tolist()):
            tf = int((docs[doc] == t).sum())
            found += idf[t] * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(docs[doc]) / mean))
        return found

    assert np.allclose(index.scores(7), [score(7, d) for d in range(150)], rtol=1e-4)
    unused, seed, offset = set(range(150)), None, 0
    for doc, start, length, _, at in pack_shard(docs, index, 100):
        if start == 0:
            if at:
                scores = index.scores(seed)
                assert scores[doc] == max(scores[d] for d in unused)
            else:
                assert doc == min(unused)
            unused.remove(doc)
        if at == 0:
            seed = doc
    assert not unused


def test_very_many_empty_texts_pack_quickly():
    docs = [np.array([2])] * 100_000
    begun = time.monotonic()
    pieces = list(pack_shard(docs, LexicalIndex(docs, np.ones(10), 1.0), 4096))
    assert [p[0] for p in pieces] == list(range(100_000)) and time.monotonic() - begun < 20
