"""Shards of near-equal size that never separate equal texts.

Texts are hashed into an ordered row of atomic groups (equal texts share a hash, so they share
a group). A contiguous partition of that row is found by searching for the smallest capacity
at which the groups still fit the shards. The groups number at most ``2 ** GROUP_BITS``
however large the corpus, so the search runs over one small array, as a Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablewash.session import materialize
from tablewash.sources import read_table

GROUP_BITS = 16
ROW_OVERHEAD_BYTES = 16
# Rows numbered by one window partition; larger groups are split by a hash of the id.
ROWS_PER_BLOCK = 10_000
_STEPS = [1 << b for b in range(GROUP_BITS, -1, -1)]
_CAPACITY_STEPS = [1 << b for b in range(60, -1, -1)]


def _ends_up_to(ends: Column, limit: Column) -> Column:
    """How many of the ascending ``ends`` are at most ``limit``, by binary search."""
    steps = F.array(*map(F.lit, _STEPS))
    fits = lambda n: (n <= F.size(ends)) & (F.get(ends, n - 1) <= limit)
    return F.aggregate(steps, F.lit(0), lambda n, step: F.when(fits(n + step), n + step).otherwise(n))


def _last_end(ends: Column, limit: Column) -> Column:
    """The largest group end that is at most ``limit``, or 0."""
    return F.coalesce(F.get(ends, _ends_up_to(ends, limit) - 1), F.lit(0).cast("long"))


def _next_end(ends: Column, start: Column) -> Column:
    """The smallest group end (0 counts as one) that is at least ``start``."""
    found = F.coalesce(F.get(ends, _ends_up_to(ends, start - 1)), F.element_at(ends, -1))
    return F.when(start <= 0, F.lit(0).cast("long")).otherwise(found)


def _smallest_capacity(ends: Column, shards: int) -> Column:
    """The smallest shard size for which greedily filled shards take all groups."""
    total = F.element_at(ends, -1)

    def too_small(capacity: Column) -> Column:
        reached = F.aggregate(
            F.sequence(F.lit(1), F.lit(shards)), F.lit(0).cast("long"), lambda end, _: _last_end(ends, end + capacity)
        )
        return reached < total

    steps = F.array(*[F.lit(s).cast("long") for s in _CAPACITY_STEPS])
    largest_too_small = F.aggregate(
        steps, F.lit(0).cast("long"), lambda c, step: F.when(too_small(c + step), c + step).otherwise(c)
    )
    return largest_too_small + 1


def _cuts(ends: Column, capacity: Column, shards: int) -> Column:
    """The end of each shard: near an even share of what is left, no shard over ``capacity``.

    ``least[i]`` is the earliest end of shard i from which the rest still fits; keeping every
    cut at or after it means that the last shard is never over capacity either.
    """
    total = F.element_at(ends, -1)
    least = F.aggregate(
        F.sequence(F.lit(1), F.lit(shards)),
        F.array(total),
        lambda cuts, _: F.concat(F.array(_next_end(ends, F.get(cuts, F.lit(0)) - capacity)), cuts),
    )

    def cut(done: Column, i: Column) -> Column:
        start = F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0).cast("long"))
        target = start + F.ceil((total - start) / (shards + 1 - i))
        below, above = _last_end(ends, target), _next_end(ends, target)
        take_above = (above - start <= capacity) & ((below <= start) | (above - target <= target - below))
        return F.greatest(F.when(take_above, above).otherwise(below), F.get(least, i))

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(shards)),
        F.array().cast("array<long>"),
        lambda done, i: F.concat(done, F.array(cut(done, i))),
    )


def shard_groups(groups: DataFrame, shards: int) -> DataFrame:
    """``group, shard`` for at most ``2 ** GROUP_BITS`` rows ``group, bytes``.

    Groups of over half an even share come first, where the shards after them can still even
    out what they leave; the others follow in the order of their hash.
    """
    everything = Window.partitionBy()
    large = F.col("bytes") * 2 * shards > F.sum("bytes").over(everything)
    in_order = Window.orderBy(F.desc("large"), "group")
    row = (
        groups.select("group", "bytes", large.alias("large"))
        .select("group", F.row_number().over(in_order).alias("at"), F.sum("bytes").over(in_order).alias("end"))
        .agg(F.array_sort(F.collect_list("end")).alias("ends"), F.array_sort(F.collect_list(F.struct("at", "group"))).alias("groups"))
        .filter(F.size("ends") > 0)
    )
    row = row.withColumn("capacity", _smallest_capacity(F.col("ends"), shards))
    row = row.withColumn("cuts", _cuts(F.col("ends"), F.col("capacity"), shards))
    placed = row.select("cuts", F.explode(F.arrays_zip("groups", "ends")).alias("g"))
    shard = F.size(F.filter("cuts", lambda cut: cut < F.col("g.ends")))
    return placed.select(F.col("g.groups.group").alias("group"), shard.alias("shard"))


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Places every row in one of ``shards`` shards whose byte sizes are as near equal as groups allow.

    Returns ``id_col, size, text_crc32, shard, slot``: the text's UTF-8 bytes plus a fixed
    overhead, its CRC-32, the shard from 0, and the row's gapless position in the shard. Rows
    with equal texts share a shard; a null text counts as empty. Repeated rows each get a
    slot. An empty table gives an empty result. Other columns of ``docs`` are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + ROW_OVERHEAD_BYTES).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.shiftrightunsigned(F.xxhash64(text), 64 - GROUP_BITS).cast("int").alias("group"),
        ),
        "sized-texts",
    )
    groups = sized.groupBy("group").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    layout = shard_groups(groups, shards).join(groups.select("group", "rows"), "group")
    # One short row for each of at most 2 ** GROUP_BITS groups.
    placed = sized.join(F.broadcast(layout), "group")
    n_blocks = F.ceil(F.col("rows") / ROWS_PER_BLOCK)
    placed = placed.withColumn("block", F.pmod(F.xxhash64("id"), n_blocks)).drop("rows")

    before = Window.partitionBy("shard").orderBy("group", "block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy("shard", "group", "block").agg(F.count("*").alias("n"))
    offsets = blocks.select("group", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    in_block = Window.partitionBy("group", "block").orderBy("id")
    return (
        placed.withColumn("at", F.row_number().over(in_block) - 1)
        .join(offsets, ["group", "block"])
        .select(F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("offset") + F.col("at")).alias("slot"))
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes, for 40 equal readers."""
    placed = shard_documents(read_table(spark, data_dir, "documents"), 40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
