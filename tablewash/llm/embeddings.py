"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction; a vector passes all filters that it has a high enough product with,
and two vectors are compared if they pass a common one. Directions are pairs of short
codewords, one for each half of the (randomly turned) space, so a vector finds all the filters
it exceeds from two small tables without trying each direction. Several independent codes make
a miss unlikely: of pairs just at a cosine of 0.9, about one in a few thousand.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.llm.components import connected_components, merge_roots
from tablewash.session import materialize
from tablewash.sources import read_table

MIN_COSINE = 0.9
CODES = 4
# The highest product that a filter may ask for; close vectors must be able to exceed one together.
NARROWEST = 0.8
LEAST_SIZE = 4
_BLOCK = 1024


@lru_cache(maxsize=16)
def _code(number: int, size: int, codewords: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random rotation and the codewords of both halves, the same wherever they are made."""
    rng = np.random.default_rng([number, size, codewords])
    turn, _ = np.linalg.qr(rng.standard_normal((size, size)))
    halves = [rng.standard_normal((n, codewords)) for n in (size // 2, size - size // 2)]
    left, right = (h / np.maximum(np.linalg.norm(h, axis=0), 1e-12) / np.sqrt(2) for h in halves)
    return turn, left, right


@lru_cache(maxsize=64)
def _bar(size: int, share: float) -> float:
    """The product that a unit vector of ``size`` components exceeds with that share of all directions."""
    # Products with a random direction have the density (1 - t^2)^((size - 3) / 2); with t as the
    # sine of an angle it has no poles.
    angle = np.linspace(0, np.pi / 2, 100_001)
    density = np.cos(angle) ** (size - 2) if size > 1 else np.where(angle == angle[-1], 1.0, 0.0)
    above = np.cumsum(density[::-1])[::-1]
    return float(np.sin(angle[np.flatnonzero(above >= 2 * share * above[0])[-1]]))


def _share(codewords: int) -> float:
    """The part of all filters that a vector is to exceed: about 20 of each code, more where there are more."""
    return min(0.5, 20 * math.sqrt(codewords / 64) / codewords**2)


@lru_cache(maxsize=64)
def codewords_for(vectors: int, size: int) -> int:
    """Codewords per half space: with more vectors, more and narrower filters.

    In a space of few dimensions filters that narrow would part close vectors, so there are fewer.
    """
    size = max(size, LEAST_SIZE)
    codewords = 1 << max(6, math.ceil(math.log2(max(vectors, 1) / 50) / 2))
    while codewords > 2 and _bar(size, _share(codewords)) > NARROWEST:
        codewords //= 2
    return codewords


def exceeded_filters(unit: np.ndarray, codewords: int, codes: int = CODES) -> tuple[np.ndarray, np.ndarray]:
    """Vector positions and the filters that those vectors exceed, for rows of unit length."""
    if unit.shape[1] < LEAST_SIZE:  # zeros change no cosine
        unit = np.pad(unit, ((0, 0), (0, LEAST_SIZE - unit.shape[1])))
    size = unit.shape[1]
    bar = _bar(size, _share(codewords))
    vectors, filters = [], []
    for number in range(codes):
        turn, left, right = _code(number, size, codewords)
        turned = unit @ turn
        first, second = turned[:, : size // 2] @ left, turned[:, size // 2 :] @ right
        # Only these first codewords can reach the bar with the best second one.
        vector, head = np.nonzero(first + second.max(axis=1)[:, None] >= bar)
        pair, tail = np.nonzero(first[vector, head][:, None] + second[vector] >= bar)
        vectors.append(vector[pair])
        filters.append((number * codewords + head[pair]) * codewords + tail)
    return np.concatenate(vectors), np.concatenate(filters)


def _link_bucket(unit: np.ndarray, copies: np.ndarray, passed: list[np.ndarray], number: int, min_cosine: float, links: np.ndarray, root: np.ndarray, members: np.ndarray) -> None:
    """Counts and joins the close pairs that meet in filter ``number`` for the first time."""
    own = unit[members]
    close = np.zeros(len(members), bool)
    for at in range(0, len(members), _BLOCK):
        close[at : at + _BLOCK] = (own[at : at + _BLOCK] @ own.T >= min_cosine).sum(axis=1) > 1
    members = members[close]
    if not len(members):
        return
    own = unit[members]
    earlier = [passed[m][: np.searchsorted(passed[m], number)] for m in members]
    known, column = np.unique(np.concatenate(earlier), return_inverse=True)
    table = np.zeros((len(members), len(known) + 1), np.float32)
    table[np.repeat(np.arange(len(members)), [len(e) for e in earlier]), column] = 1
    for at in range(0, len(members), _BLOCK):
        new = (own[at : at + _BLOCK] @ own.T >= min_cosine) & (table[at : at + _BLOCK] @ table.T == 0)
        new[np.arange(new.shape[0]), np.arange(at, at + new.shape[0])] = False
        links[members[at : at + _BLOCK]] += new @ copies[members]
        a, b = np.nonzero(new)
        merge_roots(root, members[a + at], members[b])


def near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, codes: int = CODES) -> DataFrame:
    """Partial link counts and connections ``node, other, links`` of distinct vectors.

    ``vectors`` has ``node``, ``copies`` and ``embedding``. A node's ``links`` add up to the
    copies of all vectors close to it; ``other`` is a node that it is connected to, or itself.
    """
    total = vectors.count()
    kind = "<f4" if dict(vectors.dtypes)["embedding"] == "array<float>" else "<f8"

    def units(raw: np.ndarray) -> np.ndarray:
        raw = raw.astype(np.float64)
        raw /= np.abs(raw).max(axis=1, keepdims=True)
        return raw / np.linalg.norm(raw, axis=1, keepdims=True)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, same in batch.groupby(batch["embedding"].map(len)):
                codewords = codewords_for(total, size)
                for at in range(0, len(same), _BLOCK):
                    part = same.iloc[at : at + _BLOCK]
                    raw = np.stack(part["embedding"].to_numpy()).astype(kind)
                    vector, number = exceeded_filters(units(raw), codewords, codes)
                    order = np.lexsort((number, vector))
                    vector, number = vector[order], number[order]
                    cut = np.searchsorted(vector, np.arange(len(part) + 1))
                    lists = [number[a:b].astype("<i8").tobytes() for a, b in zip(cut, cut[1:])]
                    # One row for each first codeword; the filters that share it meet in one group.
                    cell, at_vector = np.divmod(np.unique(number // codewords * len(part) + vector), len(part))
                    packed = [r.tobytes() for r in raw]
                    yield pd.DataFrame(
                        {
                            "size": size,
                            "cell": cell,
                            "node": part["node"].to_numpy()[at_vector],
                            "copies": part["copies"].to_numpy()[at_vector],
                            "vector": [packed[v] for v in at_vector],
                            "filters": [lists[v] for v in at_vector],
                        }
                    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        unit = units(np.frombuffer(b"".join(rows["vector"]), kind).reshape(len(rows), -1))
        codewords = codewords_for(total, unit.shape[1])
        node, copies, cell = rows["node"].to_numpy(), rows["copies"].to_numpy(), int(rows["cell"].iloc[0])
        passed = [np.frombuffer(f, "<i8") for f in rows["filters"]]
        owner, number = np.repeat(np.arange(len(rows)), [len(p) for p in passed]), np.concatenate(passed)
        here = number // codewords == cell
        owner, number = owner[here], number[here]
        order = np.argsort(number, kind="stable")
        owner, number = owner[order], number[order]
        links, root = np.zeros(len(rows), np.int64), np.arange(len(rows))
        cuts = np.flatnonzero(np.diff(number, prepend=-1))
        for a, b in zip(cuts, np.append(cuts[1:], len(number))):
            if b - a > 1:
                _link_bucket(unit, copies, passed, int(number[a]), min_cosine, links, root, owner[a:b])
        found = np.flatnonzero((links > 0) | (root != np.arange(len(rows))))
        return pd.DataFrame({"node": node[found], "other": node[root[found]], "links": links[found]})

    sent = vectors.mapInPandas(send, "size int, cell long, node long, copies long, vector binary, filters binary")
    return sent.groupBy("size", "cell").applyInPandas(compare, "node long, other long, links long")


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", min_cosine: float = MIN_COSINE) -> DataFrame:
    """``id_col, n_links, component_id`` of every row.

    ``n_links`` counts the other rows whose cosine with this one is at least ``min_cosine``;
    ``component_id`` is the smallest id reachable through such links, the row's own included.
    Vectors that are null, empty or zero, or hold null or non-finite components, link with
    nothing, nor do vectors of different lengths. Equal vectors are compared once. Ids must be
    longs. Other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False)) & F.col("id").isNotNull()
    distinct = materialize(
        rows.filter(usable).groupBy("embedding").agg(F.min("id").alias("node"), F.count("*").alias("copies")), "distinct-vectors"
    )
    near = materialize(near_vectors(distinct, min_cosine), "near-vectors")
    counts = near.groupBy("node").agg(F.sum("links").alias("links"))
    classes = (
        distinct.join(counts, "node", "left")
        .join(connected_components(near, "node", "other"), "node", "left")
        .select(
            F.col("embedding").alias("class"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    joined = rows.withColumn("usable", usable).join(classes, F.col("usable") & (F.col("embedding") == F.col("class")), "left")
    return joined.select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding; the first of each group is kept."""
    linked = link_vectors(read_table(spark, data_dir, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))
