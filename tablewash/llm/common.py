"""Small helpers shared by the training-data operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewash.session import materialize

HOLD_OUT_FOLDS = 5


def fold_of(id_col: str) -> Column:
    """Stable fold 0 to 4 of a row: CRC-32 of its id as text, modulo 5. A null id is in fold 0."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % HOLD_OUT_FOLDS, F.lit(0)).cast("int")


def is_held_out(id_col: str) -> Column:
    """True for the fold that no model may learn from."""
    return fold_of(id_col) == 0


def bounded_sample(df: DataFrame, id_col: str, max_rows: int) -> DataFrame:
    """About ``max_rows`` rows of ``df`` (all, if it has fewer), picked by a hash of the id.

    The choice is the same on every run. The row count is exact up to the random spread of a
    hash, a few square roots of ``max_rows``; ids that repeat are taken together.
    """
    total = df.count()
    if total <= max_rows:
        return df
    buckets = 1 << 30
    return df.filter(F.pmod(F.xxhash64(F.col(id_col)), F.lit(buckets)) < int(buckets * max_rows / total))


def bounded_sample_of_each(df: DataFrame, group_col: str, id_col: str, max_rows: int, least: int) -> DataFrame:
    """``bounded_sample``, but with about ``least`` rows of each group (all, if it has fewer).

    The sample grows by at most ``least`` rows for each value of ``group_col``.
    """
    counts = df.groupBy(F.col(group_col).alias("_group")).count()
    total = F.sum("count").over(Window.partitionBy())
    shares = counts.select("_group", F.greatest(F.lit(max_rows) / total, F.lit(least) / F.col("count")).alias("_share"))
    # Written down, the few rows show their size, and ``df`` need not be shuffled to meet them.
    shares = materialize(shares, "sample-shares")
    picked = F.pmod(F.xxhash64(F.col(id_col)), F.lit(1 << 30)) < F.col("_share") * (1 << 30)
    return df.join(shares, F.col(group_col) == F.col("_group")).filter(picked).select(*df.columns)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def tokenizer_path(path: str | None, file_name: str) -> str:
    """``path``, or the file of that name in the folder that ``TOKENIZER_DIR`` names.

    Resolved where it is called, so that an executor finds its own copy.
    """
    return path or os.path.join(os.environ["TOKENIZER_DIR"], file_name)


def byte_letters() -> dict[str, int]:
    """The byte behind each letter with which byte-level vocabularies spell their tokens.

    Printable bytes of Latin-1 stand for themselves, the others for the letters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
