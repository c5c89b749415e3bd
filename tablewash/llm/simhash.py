"""Near-duplicate documents by SimHash: 64-bit fingerprints within a few bits of each other.

Equal fingerprints collapse first. The distinct ones form a binary trie, which is joined with
itself: pairs of nodes are followed down together, differing bits add up, and a pair is
dropped once they exceed the budget. If at most k bits differ, one of k + 1 stretches of bits
is equal in both; so the trie is built once for each stretch, with that stretch on top, and
its subtrees are independent pieces of work.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.llm.common import free_name
from tablewash.llm.components import connected_components, merge_roots
from tablewash.session import materialize
from tablewash.sources import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
FINGERPRINT_BITS = 64
# Fingerprints in one subtree that a task handles at once, on average.
SUBTREE_SIZE = 10_000
_FRONTIER = 1 << 20


def fingerprint_of(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*[words[i:] for i in range(min(shingle_words, len(words)))]))
    hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], np.uint64)
    votes = np.zeros(FINGERPRINT_BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        votes += np.unpackbits(hashes[at : at + (1 << 16)].byteswap().view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(hashes)).tobytes(), "big")


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of whole texts as a long that holds its 64 bits."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint_of(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return fingerprints(text)


class _Forest:
    """Which fingerprints are known to be connected; every label is the root of its group."""

    def __init__(self, size: int):
        self.root = np.arange(size)
        self._renew()

    def _renew(self) -> None:
        self._changes = np.concatenate([[0], np.cumsum(self.root[1:] != self.root[:-1])])

    def connected(self, pairs: np.ndarray) -> np.ndarray:
        """Whether all fingerprints below both nodes of each pair are connected already."""
        a, a_end, b, b_end = pairs[:4]
        even = (self._changes[a] == self._changes[a_end - 1]) & (self._changes[b] == self._changes[b_end - 1])
        return even & (self.root[a] == self.root[b])

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        merge_roots(self.root, a, b)
        self._renew()


def trie_links(values: np.ndarray, shared_bits: int, max_bits: int) -> np.ndarray:
    """For each of the ascending distinct ``values``, the position of one it is connected to.

    Connections run through pairs that agree in their first ``shared_bits`` bits and differ in
    at most ``max_bits`` of the rest. Narrow budgets come first: what they connect needs no
    closer look later, so a dense group of near copies doesn't cost a step for every pair.
    """
    forest = _Forest(len(values))
    if len(values) < 2:
        return forest.root
    top = values >> np.uint64(FINGERPRINT_BITS - shared_bits)
    starts = np.concatenate([[0], np.flatnonzero(top[1:] != top[:-1]) + 1])
    ends = np.append(starts[1:], len(values))
    several = ends - starts > 1
    starts, ends = starts[several], ends[several]
    ones = {
        d: np.concatenate([[0], np.cumsum((values >> np.uint64(FINGERPRINT_BITS - 1 - d)) & np.uint64(1))]).astype(np.int64)
        for d in range(shared_bits, FINGERPRINT_BITS)
    }
    for budget in sorted({1, max_bits}):
        # Node pairs: first and end position of both nodes, and the bits in which they differ.
        todo = [(shared_bits, np.stack([starts, ends, starts, ends, np.zeros_like(starts)]))]
        while todo:
            depth, pairs = todo.pop()
            if pairs.shape[1] > _FRONTIER:
                half = pairs.shape[1] // 2
                todo += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
                continue
            pairs = pairs[:, ~forest.connected(pairs)]
            a, a_end, b, b_end, bits = pairs
            leaves = (a_end - a == 1) & (b_end - b == 1)
            if leaves.any():
                x, y = a[leaves], b[leaves]
                close = np.bitwise_count(values[x] ^ values[y]) <= budget
                forest.link(x[close], y[close])
                pairs = pairs[:, ~leaves]
                a, a_end, b, b_end, bits = pairs
            if not pairs.size:
                continue
            count = ones[depth]
            a_mid, b_mid = a_end - (count[a_end] - count[a]), b_end - (count[b_end] - count[b])
            crossed = np.stack([a_mid, a_end, b, b_mid, bits + 1])[:, a != b]  # a node crosses itself once
            below = np.concatenate(
                [np.stack([a, a_mid, b, b_mid, bits]), np.stack([a_mid, a_end, b_mid, b_end, bits]), np.stack([a, a_mid, b_mid, b_end, bits + 1]), crossed],
                axis=1,
            )
            alone = (below[0] == below[2]) & (below[1] - below[0] == 1)
            alive = (below[1] > below[0]) & (below[3] > below[2]) & (below[4] <= budget) & ~alone
            todo.append((depth + 1, below[:, alive]))
    return forest.root


def near_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that connect the nodes whose fingerprints differ in at most ``max_bits`` bits.

    ``fingerprints`` has one row ``fingerprint, node`` per distinct fingerprint. Only as many
    links come back as are needed to connect each group, not one for every pair.
    """
    stretch = FINGERPRINT_BITS // (max_bits + 1)
    count = fingerprints.count()
    split_bits = min(stretch, max(0, math.ceil(math.log2(max(count, 1) / SUBTREE_SIZE))))
    turned = fingerprints.withColumn("turn", F.explode(F.array(*[F.lit(i * stretch) for i in range(max_bits + 1)])))
    value = F.expr("CASE WHEN turn = 0 THEN fingerprint ELSE shiftleft(fingerprint, turn) | shiftrightunsigned(fingerprint, 64 - turn) END")
    subtree = F.shiftrightunsigned("value", FINGERPRINT_BITS - split_bits) if split_bits else F.lit(0).cast("long")
    turned = turned.select("turn", "node", value.alias("value")).withColumn("subtree", subtree)

    def join_subtree(rows: pd.DataFrame) -> pd.DataFrame:
        values, nodes = rows["value"].to_numpy(np.int64).view(np.uint64), rows["node"].to_numpy()
        order = np.argsort(values)
        root = trie_links(values[order], stretch, max_bits)
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pd.DataFrame({"a": nodes[order][linked], "b": nodes[order][root[linked]]})

    return turned.groupBy("turn", "subtree").applyInPandas(join_subtree, "a long, b long")


def simhash_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``id_col, fingerprint, component_id`` of every row.

    ``fingerprint`` is a long with the 64 bits. ``component_id`` is the smallest id that can be
    reached through links, the row's own included. Texts that are null or have no words share
    fingerprint 0 and link like any others. Ids must be longs; repeated ids keep their rows.
    Other columns of ``docs`` are ignored.
    """
    prints = materialize(docs.select(F.col(id_col).cast("long").alias("id"), simhash(F.col(text_col), shingle_words).alias("fingerprint")), "fingerprints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("id").alias("node")), "distinct-fingerprints")
    components = connected_components(near_fingerprints(distinct.filter("node IS NOT NULL"), max_bits), "a", "b")
    groups = distinct.join(components, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def document_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` with exactly one row of each group of near duplicates: the first by id.

    Rows count, not ids: of rows that repeat one stays, and different texts under one id are
    judged apart. Null ids come last in their group; equal ids are told apart by a hash of the row.
    """
    row = F.xxhash64(*docs.columns)
    prints = docs.select(F.struct(F.col("doc_id").isNull(), "doc_id", row).alias("place"), row.alias("row"), simhash(F.col("text")).alias("fingerprint"))
    rows = prints.groupBy("fingerprint", "place", "row").count()
    distinct = materialize(
        rows.groupBy("fingerprint").agg(F.min(F.struct("place", "row", "count")).alias("first")).withColumn("node", F.col("fingerprint")), "distinct-fingerprints"
    )
    components = connected_components(near_fingerprints(distinct.select("fingerprint", "node")), "a", "b")
    firsts = distinct.join(components, "node", "left").groupBy(F.coalesce("component", "node")).agg(F.min("first").alias("first"))
    name = free_name(docs, "_row")
    firsts = materialize(firsts.select(F.col("first.row").alias(name), F.col("first.count").alias("copies")), "first-documents")
    keyed = docs.withColumn(name, row)
    single = keyed.join(firsts.filter("copies = 1").select(name), name, "left_semi")
    repeated = keyed.join(firsts.filter("copies > 1").select(name), name, "left_semi").dropDuplicates([name])
    return single.unionAll(repeated).select(*docs.columns)
