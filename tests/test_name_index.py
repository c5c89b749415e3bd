"""Names that arrive in parts get the spellings that they would get all together."""

from __future__ import annotations

import random

from tablewash.operators import matching
from tablewash.operators.name_index import NameIndex


def test_parts_equal_a_full_rebuild(spark, tmp_path):
    # Made-up studio names with typos, turned words, repeats and gaps.
    rng = random.Random(12)
    stems = ["northern harbour", "northwind", "acme", "red fox", "western meadow films"]
    rows = []
    for i in range(500):
        name = list(rng.choice(stems))
        if rng.random() < 0.4:
            name[rng.randrange(len(name))] = rng.choice("aeiou ")
        words = "".join(name).split()
        rng.shuffle(words)
        rows.append((i, None if rng.random() < 0.05 else " ".join(words)))
    schema, index = "row_id long, studio string", NameIndex.empty(spark)
    for part in (rows[:300], rows[300:301], rows[301:310], [], rows[310:]):
        index = index.add(spark.createDataFrame(part, schema), "studio", "row_id")
        index = NameIndex.read(spark, index.write(f"{tmp_path}/names"))
        so_far = rows[: rows.index(part[-1]) + 1] if part else so_far
        whole = matching.canonical_name_mapping(spark.createDataFrame(so_far, schema), "studio", "row_id")
        assert {(r["name"], r["canonical"]) for r in index.mapping.collect()} == {tuple(r) for r in whole.collect()}
