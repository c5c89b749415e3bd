"""Hard negatives: rows of another label that score close to an anchor's own positives.

Scores are inner products of integer vectors. Rows lie in blocks, and each block keeps one list of
its rows for every dimension, sorted by that component. An anchor reads the lists in step, each
from the end that its own sign favours, and scores every row it meets. No row that it has yet to
meet can score more than the components at the places it has reached, so it stops once that bound
falls below what it still looks for. The best rows of all blocks are then compared with each other.

Two such searches are needed: one for the positives, whose scores set the windows in which
negatives count, and one for the negatives in these windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewash.session import materialize

ROWS_PER_BLOCK = 16_384
ANCHORS_PER_GROUP = 4_096
_FIRST_STEP = 32


def _integers(vectors: pd.Series, scale: int) -> np.ndarray:
    return np.floor(np.stack(vectors.to_numpy()).astype(np.float64) * scale)


class SortedLists:
    """Vectors with one list of them for each dimension, in ascending order of that component."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.order = np.argsort(vectors, axis=0, kind="stable")

    def scored(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Row numbers and their scores, best lists' ends first, and the most that others can score."""
        rows, forward = len(self.vectors), anchor < 0
        seen, reached, step = np.zeros(rows, bool), 0, _FIRST_STEP
        while reached < rows:
            end = min(rows, reached + step)
            met = np.zeros(rows, bool)
            met[self.order[reached:end, forward]] = True
            met[self.order[rows - end : rows - reached, ~forward]] = True
            new = np.flatnonzero(met & ~seen)
            seen[new] = True
            last = np.where(forward, self.order[end - 1], self.order[rows - end])
            bound = float(anchor @ self.vectors[last, np.arange(len(anchor))]) if end < rows else -np.inf
            yield new, self.vectors[new] @ anchor, bound
            reached, step = end, step * 2


class _Best:
    """The first ``k`` rows found so far: highest scores first, then smallest ids."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.empty(0), np.empty(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        if len(scores) > self.k:
            near = scores >= np.partition(scores, -self.k)[-self.k]
            scores, ids = scores[near], ids[near]
        first = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[first], ids[first]

    def is_final(self, bound: float, lowest: float = -np.inf) -> bool:
        """True if no row scoring up to ``bound``, but at least ``lowest``, can still get in."""
        return bound < lowest or (len(self.scores) == self.k and bound < self.scores[-1])


def _search_blocks(rows: DataFrame, anchors: DataFrame, search, schema: str) -> DataFrame:
    """Runs ``search(rows, anchors)`` on every block of rows with every group of anchors."""
    sizes = rows.groupBy("size").agg(F.count("*").alias("rows"), F.count_if("is_anchor").alias("anchors"))
    blocks, groups = F.ceil(F.col("rows") / ROWS_PER_BLOCK), F.greatest(F.lit(1), F.ceil(F.col("anchors") / ANCHORS_PER_GROUP))
    # One row for each vector length.
    sizes = materialize(sizes.select("size", blocks.alias("blocks"), groups.alias("groups")), "vector-blocks")
    number = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    left = rows.join(sizes, "size").withColumn("block", number("blocks")).withColumn("group", every("groups"))
    right = anchors.join(sizes, "size").withColumn("group", number("groups")).withColumn("block", every("blocks"))
    keys = ["size", "block", "group"]
    left = left.drop("blocks", "groups", "is_anchor")
    # Both sides come from one table; columns of the second need names of their own in the plan.
    right = right.select(*[F.col(c).alias(c) for c in right.columns if c not in ("blocks", "groups", "is_anchor")])

    def both(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        return search(rows, anchors) if len(rows) and len(anchors) else search(rows[:0], anchors[:0])

    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(both, schema)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives within a window of scores.

    Every component ``x`` becomes ``floor(scale * x)``; a row's score is its inner product with the
    anchor. Higher scores come first, then smaller ids. An anchor's positives are its first
    ``positives`` other rows of the same label. For each of them, the first ``negatives`` rows of
    other labels count whose score lies between the two percentages ``window`` of the positive's.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``, without
    rows for positives that have no such negative. Rows take no part if their id, label or vector
    is null, or if the vector is empty or holds null or non-finite components. Of rows that share an
    id, the one with the smallest label and vector counts. Vectors meet only vectors of their own
    length. Ids must be longs, and scores are exact below ``2 ** 53``. Other columns are ignored.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("embedding"), is_anchor.alias("is_anchor")
    ).filter(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite)
    first = rows.groupBy("id").agg(F.min(F.struct("label", "embedding", "is_anchor")).alias("row"))
    rows = materialize(first.select("id", "row.*", F.size("row.embedding").alias("size")), "labelled-vectors")
    anchors = rows.filter("is_anchor")
    low, high = window

    def own_label(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows):
            lists, ids, labels = SortedLists(_integers(rows["embedding"], scale)), rows["id"].to_numpy(), rows["label"].to_numpy()
            for anchor, label, vector in zip(anchors["id"], anchors["label"], _integers(anchors["embedding"], scale)):
                best = _Best(positives)
                for new, scores, bound in lists.scored(vector):
                    same = (labels[new] == label) & (ids[new] != anchor)
                    best.add(scores[same], ids[new[same]])
                    if best.is_final(bound):
                        break
                found.append(pd.DataFrame({"anchor_id": anchor, "positive_id": best.ids, "positive_score": best.scores.astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame({"anchor_id": [], "positive_id": [], "positive_score": []}, dtype=np.int64)

    def other_labels(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        columns, found = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"], []
        if len(rows):
            lists, ids, labels = SortedLists(_integers(rows["embedding"], scale)), rows["id"].to_numpy(), rows["label"].to_numpy()
            for anchor, label, chosen, vector in zip(anchors["id"], anchors["label"], anchors["positives"], _integers(anchors["embedding"], scale)):
                wanted = [(p["id"], p["score"], _Best(negatives)) for p in chosen]
                for new, scores, bound in lists.scored(vector):
                    other = labels[new] != label
                    scores, new_ids = scores[other], ids[new[other]]
                    for _, score, best in wanted:
                        inside = (low * score <= 100 * scores) & (100 * scores <= high * score)
                        best.add(scores[inside], new_ids[inside])
                    if all(best.is_final(bound, low * score / 100) for _, score, best in wanted):
                        break
                for positive, score, best in wanted:
                    found += [(anchor, positive, score, n, int(s)) for n, s in zip(best.ids, best.scores)]
        return pd.DataFrame(found, columns=columns).astype(np.int64)

    near = _search_blocks(rows, anchors, own_label, "anchor_id long, positive_id long, positive_score long")
    in_order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = near.withColumn("place", F.row_number().over(in_order)).filter(F.col("place") <= positives)
    # At most ``positives`` rows for each anchor.
    chosen = chosen.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives")
    )
    anchors = materialize(anchors.join(chosen, "id"), "anchors-with-positives")

    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    far = _search_blocks(rows, anchors, other_labels, schema)
    in_order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = far.withColumn("rank", F.row_number().over(in_order)).filter(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
