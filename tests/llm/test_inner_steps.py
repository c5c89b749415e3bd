"""Inner steps of the operators against trying every possibility."""

from __future__ import annotations

import random
from itertools import combinations, product

import numpy as np
import pytest

from tablewash.llm.quality import LineChain
from tablewash.llm.sharding import shard_groups


def test_line_marginals_equal_the_sum_over_all_labellings():
    rng = np.random.default_rng(5)
    lines = np.array([3, 1, 5, 2])
    emission, link = rng.standard_normal(lines.sum()), rng.standard_normal((2, 2))
    forward, backward = LineChain(lines).messages(emission, link)
    found, start = 1 / (1 + np.exp(-(forward + backward))), 0
    for n in lines.tolist():
        own, total, good = emission[start : start + n], 0.0, np.zeros(n)
        for labels in product((0, 1), repeat=n):
            weight = np.exp(own @ np.array(labels) + sum(link[a, b] for a, b in zip(labels, labels[1:])))
            total, good = total + weight, good + weight * np.array(labels)
        assert np.allclose(found[start : start + n], good / total)
        start += n


@pytest.mark.parametrize("seed", range(6))
def test_no_other_cuts_give_a_smaller_largest_shard(spark, seed):
    rng = random.Random(seed)
    sizes = [rng.choice([1, 5, 20, 21, 400]) * rng.randint(1, 4) for _ in range(11)]
    shards, total = rng.randint(2, 5), sum(sizes)
    placed = {r["group"]: r["shard"] for r in shard_groups(spark.createDataFrame(list(enumerate(sizes)), "group int, bytes long"), shards).collect()}
    # Groups of over half an even share stand first; shards are stretches of this row.
    row = sorted(range(11), key=lambda g: (sizes[g] * 2 * shards <= total, g))
    assert [placed[g] for g in row] == sorted(placed.values()) and max(placed.values()) < shards
    largest = max(sum(sizes[g] for g in row if placed[g] == s) for s in range(shards))
    cuts = ([0, *c, 11] for c in combinations(range(12), shards - 1))
    assert largest == min(max(sum(sizes[g] for g in row[a:b]) for a, b in zip(c, c[1:])) for c in cuts)
