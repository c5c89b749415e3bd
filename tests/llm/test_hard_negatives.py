"""Hard negatives against scoring every anchor with every row."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewash.llm import hard_negatives
from tablewash.llm.hard_negatives import SortedLists, mine_hard_negatives


def _expected(rows: list[tuple]) -> set[tuple]:
    whole = {i: (label, np.floor(np.array(v, np.float64) * 256).astype(np.int64)) for i, v, label, *_ in rows}
    found = set()
    for anchor, (label, vector) in whole.items():
        if anchor % 10:
            continue
        scored = sorted((-int(vector @ v), i, other == label) for i, (other, v) in whole.items() if i != anchor and len(v) == len(vector))
        for positive_score, positive, _ in [s for s in scored if s[2]][:5]:
            inside = [s for s in scored if not s[2] and 30 * -positive_score <= 100 * -s[0] <= 90 * -positive_score]
            found |= {(anchor, positive, rank, n, -positive_score, -s) for rank, (s, n, _) in enumerate(inside[:10], 1)}
    return found


@pytest.mark.parametrize("block,group", [(hard_negatives.ROWS_PER_BLOCK, hard_negatives.ANCHORS_PER_GROUP), (90, 7)])
def test_hard_negatives_equal_all_pairs(spark, monkeypatch, block, group):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_BLOCK", block)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_GROUP", group)
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((12, 8))
    vectors = (centres[rng.integers(0, 12, 500)] + rng.standard_normal((500, 8))).astype(np.float32) / 4
    rows = [(i, v.tolist(), int(rng.integers(0, 4)), 0, "x") for i, v in enumerate(vectors)]
    rows += [(500 + i, [0.0] * 8, i % 2, 0, "x") for i in range(30)]  # zero vectors, all of them tied
    rows += [(600 + i, [0.25, 0.5], i % 2, 0, "x") for i in range(15)]  # another length
    odd = [None, [], [1.0, None] * 4, [float("nan")] * 8, [float("inf")] * 8]
    unusable = [(700 + 10 * i, v, 1, 0, "x") for i, v in enumerate(odd)] + [(800, [1.0] * 8, None, 0, "x"), (None, [1.0] * 8, 1, 0, "x")]
    table = spark.createDataFrame(rows + unusable + rows[:20], "vec_id long, embedding array<float>, label int, block int, id string").repartition(5)
    found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == _expected(rows)
    assert len(found) > 500
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert mine_hard_negatives(table, F.lit(False)).count() == 0


def test_unseen_rows_never_pass_the_bound():
    rng = np.random.default_rng(6)
    lists = SortedLists(np.floor(rng.standard_normal((3000, 5)) * 20))
    anchor = np.array([3.0, -2.0, 0.0, 7.0, -1.0])
    scores, seen, stopped = lists.vectors @ anchor, np.zeros(3000, bool), []
    for new, found, bound in lists.scored(anchor):
        assert not seen[new].any() and (found == scores[new]).all()
        seen[new] = True
        assert seen.all() or scores[~seen].max() <= bound
        if np.sort(scores[seen])[-10] > bound:
            stopped.append(seen.sum())
    assert seen.all() and stopped[0] < 2000
