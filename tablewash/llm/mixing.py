"""A training mix that takes from each source in proportion to its weight, evenly all the way.

1. Each source's documents are shuffled by a hash and laid end to end, and this line of words is
   cut into blocks of equal length.
2. The slots of the mix are numbered. Slot ``n`` stands at the fractional part of ``n`` times the
   golden ratio, which spreads any run of slots evenly over 0 to 1. There, each source owns a
   stretch as long as its share of the slots, so the point decides which source fills the slot.
3. A source's first slot takes its first block, the next its second, and so on; after the last
   block the line begins anew, until the source has given the words wanted from it.

Each step is a join or a window over short rows. Windows over one source run over buckets of its
documents or chunks of its slots, so one that holds most of the rows is shared by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewash.session import materialize
from tablewash.sources import read_table

BLOCK_WORDS = 1024
ROWS_PER_BUCKET = 2_000
SLOTS_PER_CHUNK = 1 << 16
GOLDEN_RATIO = 0.6180339887498949  # its fractional part
_SPACE = " \t\n\x0b\f\r"


def count_words(text: Column) -> Column:
    """Number of words between ASCII white space; none in a null text."""
    marks = F.regexp_replace(F.ltrim(text, F.lit(_SPACE)), r"[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+", "w")
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


# A source of ``source_size`` words has ``blocks`` blocks; the first ``wider`` of them hold one word
# more than ``width``. These expressions give where a block starts and which block holds a word.
_BLOCK_START = "({block} * width + least({block}, wider))"
_BLOCK_OF = "if({word} < wider * (width + 1), {word} div (width + 1), wider + ({word} - wider * (width + 1)) div width)"


def plan_sources(sizes: DataFrame, weights: Sequence[float], share: float, most_repeats: float) -> DataFrame:
    """What each source gives: its target in words, its blocks and its stretch of the slots.

    ``sizes`` has one row ``source, source_size`` for each source. In code point order, null last,
    the sources take the ``weights`` in turn, again from the first after the last. ``share`` times
    all words are wanted. Sources whose part exceeds ``most_repeats`` times their size stop there,
    and the others take the rest by weight.
    """
    all_sources = Window.partitionBy()
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    given = F.array(*[F.lit(float(w)) for w in weights])
    plan = sizes.withColumn("number", F.row_number().over(in_order))
    plan = plan.withColumn("weight", F.get(given, (F.col("number") - 1) % len(weights))).withColumn("most", F.col("source_size") * float(most_repeats))

    # The sources that reach their most are those with the least room for their weight. Each row's
    # ``level`` is what one unit of weight gets if all rows before it have reached theirs.
    by_room = Window.orderBy(F.col("most") / F.col("weight"), "number")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    taken = F.coalesce(F.sum("most").over(before), F.lit(0.0))
    left = F.sum("weight").over(all_sources) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    plan = plan.withColumn("level", (F.sum("source_size").over(all_sources) * float(share) - taken) / left)
    enough = F.when(F.col("most") / F.col("weight") >= F.col("level"), F.struct(F.col("most") / F.col("weight"), "number", "level"))
    plan = plan.withColumn("level", F.min(enough).over(all_sources)["level"])
    plan = plan.withColumn("target", F.least("most", F.coalesce(F.col("level") * F.col("weight"), "most")))

    plan = plan.withColumn("wanted", F.floor("target")).withColumn("blocks", F.expr(f"(source_size + {BLOCK_WORDS - 1}) div {BLOCK_WORDS}"))
    one = F.greatest("blocks", F.lit(1))
    plan = plan.withColumn("_one", one).withColumn("width", F.expr("source_size div _one")).withColumn("wider", F.expr("source_size % _one"))
    last_block = _BLOCK_OF.format(word="(wanted % source_size - 1)")
    slots = F.expr(f"if(wanted = 0, 0, wanted div source_size * blocks + if(wanted % source_size = 0, 0, {last_block} + 1))")
    plan = plan.withColumn("slots", slots.cast("long"))
    plan = plan.withColumn("first_slot", F.sum("slots").over(in_order) - F.col("slots"))
    return plan.drop("most", "level", "weight", "_one")


def schedule_slots(plan: DataFrame) -> DataFrame:
    """``slot, number, block, words`` for every slot: its source, block and how much of it to take.

    A source's part of the evenly spread points can be a few slots short or over. Slots over its
    need stay empty, and what it lacks comes after the last slot.
    """
    spark = plan.sparkSession
    total, sources = plan.agg(F.coalesce(F.sum("slots"), F.lit(0)), F.count("*")).first()
    # The points are looked up in cells, so that each meets only the sources of its own cell.
    cell = max(1, total // (4 * max(sources, 1)))
    stretches = plan.filter("slots > 0").select(
        "number", "first_slot", "slots", F.explode(F.expr(f"sequence(first_slot div {cell}, (first_slot + slots - 1) div {cell})")).alias("cell")
    )
    points = spark.range(total).select(
        F.col("id").alias("slot"), F.expr(f"id div {SLOTS_PER_CHUNK}").alias("chunk"), F.floor(F.pmod(F.col("id") * GOLDEN_RATIO, F.lit(1.0)) * total).alias("point")
    )
    filled = (
        points.withColumn("cell", F.expr(f"point div {cell}"))
        .join(stretches, "cell")
        .filter("point >= first_slot AND point < first_slot + slots")
        .select("slot", "chunk", "number")
    )
    chunks = filled.groupBy("number", "chunk").agg(F.count("*").alias("n"))
    before = Window.partitionBy("number").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = materialize(chunks.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))), "slots-by-source")
    in_chunk = Window.partitionBy("number", "chunk").orderBy("slot")
    ranked = filled.withColumn("place", F.row_number().over(in_chunk)).join(chunks, ["number", "chunk"]).select(
        "number", "slot", (F.col("before") + F.col("place") - 1).alias("rank")
    )
    lacking = (
        plan.join(chunks.groupBy("number").agg(F.sum("n").alias("n")), "number", "left")
        .withColumn("n", F.coalesce("n", F.lit(0)))
        .filter("n < slots")
        .select("number", "first_slot", F.explode(F.expr("sequence(n, slots - 1)")).alias("rank"))
        .select("number", (F.col("first_slot") + F.col("rank") + total).alias("slot"), "rank")
    )
    placed = ranked.unionByName(lacking).join(plan, "number").filter("rank < slots").withColumn("block", F.expr("rank % blocks"))
    start, end = (_BLOCK_START.format(block=b) for b in ("block", "(block + 1)"))
    words = F.expr(f"least({end}, wanted - rank div blocks * source_size) - {start}")
    return placed.select("slot", "number", "block", words.alias("words"))


def mix_documents(
    docs: DataFrame,
    weights: Sequence[float],
    share: float = 1.0,
    most_repeats: float = 1.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """The mix: which words of which document fill each slot, and what the mix leaves out.

    Returns ``id_col, copy, size, source, source_size, target, slot, place, start, words``. Read in
    the order of ``slot`` and ``place``, each row takes ``words`` words of a document from word
    ``start`` (from 0) on. Parts that no slot takes have a null ``slot`` and 0 ``words``, so every
    row of ``docs`` occurs. ``source_size`` and ``target`` are the words that the source has and
    that it should give (see ``plan_sources``); it gives the target, rounded down.

    A null text has no words. Null sources are one source. Rows that agree in id, source and size
    are told apart by ``copy`` (from 1). The result depends on the rows alone, not on their order or
    partitions. An empty table gives an empty mix. Weights must be positive.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("a mix needs positive weights")
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), count_words(F.col(text_col)).alias("size"))
    sized = materialize(sized.groupBy("id", "source", "size").agg(F.count("*").alias("copies")), "sized-documents")
    sources = sized.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("source_size"))
    plan = materialize(plan_sources(sources, weights, share, most_repeats), "mix-plan")

    total = sized.count()
    bits = max(0, (total // ROWS_PER_BUCKET).bit_length())
    placed = sized.withColumn("hash", F.xxhash64("id")).join(
        plan.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))
    ).withColumn("bucket", F.pmod("hash", F.lit(1 << bits)))
    totals = placed.groupBy("number", "bucket").agg(F.sum(F.col("size") * F.col("copies")).alias("n"))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    buckets = totals.select(
        "number", "bucket", F.coalesce(F.sum("n").over(before(Window.partitionBy("number").orderBy("bucket"))), F.lit(0)).alias("before")
    )
    in_bucket = Window.partitionBy("number", "bucket").orderBy("hash", "id", "size")
    line = placed.withColumn("begin", F.coalesce(F.sum(F.col("size") * F.col("copies")).over(before(in_bucket)), F.lit(0)))
    line = line.join(buckets, ["number", "bucket"]).withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    line = line.withColumn("begin", F.expr("before + begin + (copy - 1) * size")).withColumn("end", F.expr("begin + size"))

    first, last = _BLOCK_OF.format(word="begin"), _BLOCK_OF.format(word="(end - 1)")
    parts = line.withColumn("block", F.explode_outer(F.expr(f"if(size = 0, null, sequence({first}, {last}))")))
    parts = parts.withColumn("block_start", F.expr(_BLOCK_START.format(block="block")))
    parts = parts.withColumn("from", F.greatest("begin", "block_start")).withColumn("to", F.expr(f"least(end, {_BLOCK_START.format(block='(block + 1)')})"))
    parts = parts.select(
        "id", "copy", "size", "source", "source_size", "target", "number", "block",
        (F.col("from") - F.col("block_start")).alias("place"), (F.col("from") - F.col("begin")).alias("start"), (F.col("to") - F.col("from")).alias("n"),
    )
    slots = schedule_slots(plan).withColumnRenamed("words", "taken")
    mixed = parts.join(slots, ["number", "block"], "left")
    words = F.greatest(F.lit(0), F.least("n", F.coalesce("taken", F.lit(0)) - F.coalesce("place", F.lit(0))))
    mixed = mixed.withColumn("words", F.when(F.col("n") > 0, words).otherwise(0).cast("long"))
    return mixed.select(
        F.col("id").alias(id_col), "copy", "size", "source", "source_size", "target",
        F.when(F.col("words") > 0, F.col("slot")).alias("slot"), "place", "start", "words",
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document.

    The sources weigh 3, 1 and 2 in turn. The mix is half as large again as the corpus, but takes
    no document more than twice.
    """
    mixed = mix_documents(read_table(spark, data_dir, "documents"), [3, 1, 2], share=1.5, most_repeats=2)
    taken = mixed.groupBy("doc_id", "copy", "size", "source", "source_size", "target").agg(F.sum("words").alias("taken"))
    return taken.select("doc_id", "size", "source_size", "target", "taken")
