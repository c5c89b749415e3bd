"""Benchmark passages inside training documents, found by a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words. A document can hold a window only
if it holds the window's rarest word, so documents and windows meet on that one word; the
word's position then fixes where the window would lie, which must be inside the document, and
the words there are compared one by one. Everything runs as Spark expressions.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.llm.common import free_name
from tablewash.session import materialize
from tablewash.sources import read_table

WINDOW_WORDS = 13
# Everything in ASCII but digits and letters separates words.
_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Benchmark windows sent to all tasks at once; more are joined in as many passes as it takes.
WINDOWS_PER_PASS = 200_000


def words_of(text: Column) -> Column:
    """The words of a text, with A to Z in lower case and every other letter as it is."""
    only_ascii = F.length(text) == F.octet_length(text)
    lowered = F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.filter(F.split(lowered, _BREAK), lambda w: w != "")


def item_windows(items: DataFrame, item_col: str, text_col: str, window_words: int) -> DataFrame:
    """``window, item_ids`` for each distinct window; an item shorter than one is a window itself."""
    words = items.select(F.col(item_col).cast("string").alias("item"), words_of(F.col(text_col)).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1)))
    windows = words.filter(F.size("words") > 0).select(
        "item", F.explode(F.transform(starts, lambda at: F.slice("words", at, window_words))).alias("window")
    )
    return windows.groupBy("window").agg(F.collect_set("item").alias("item_ids"))


def rarest_words(windows: DataFrame, texts: DataFrame) -> DataFrame:
    """``windows`` with ``rare``, the word least frequent in all ``texts``, and its offset ``at``."""
    members = windows.select("window", F.posexplode("window").alias("at", "word"))
    vocabulary = materialize(members.select("word").distinct(), "benchmark-words")
    if vocabulary.count() <= WINDOWS_PER_PASS:
        vocabulary = F.broadcast(vocabulary)
    counts = texts.select(F.explode("words").alias("word")).join(vocabulary, "word").groupBy("word").count()
    ranked = members.join(counts, "word", "left").groupBy("window").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word", "at")).alias("first")
    )
    return windows.join(ranked, "window").select("window", "item_ids", F.col("first.word").alias("rare"), F.col("first.at").alias("at"))


def find_windows(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """``id, digest, start, length, item_ids`` for each place where a window occurs in a text."""
    start = F.col("position") - F.col("at")
    inside = (start >= 0) & (start + F.size("window") <= F.size("words"))
    found = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("window")) == F.col("window")
    positions = texts.select("id", "digest", "words", F.posexplode("words").alias("position", "word"))
    passes = max(1, -(-windows.count() // WINDOWS_PER_PASS))
    parts = [windows.filter(F.pmod(F.xxhash64("window"), F.lit(passes)) == i) if passes > 1 else windows for i in range(passes)]
    hits = [positions.join(F.broadcast(part), (F.col("word") == F.col("rare")) & inside & found) for part in parts]
    return reduce(DataFrame.unionAll, hits).select("id", "digest", start.alias("start"), F.size("window").alias("length"), "item_ids")


def _covered(spans: Column) -> Column:
    """Words covered by spans of ``start`` and ``length``, each word once."""
    state = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("end"))

    def add(done: Column, span: Column) -> Column:
        end = span["start"] + span["length"]
        new = F.greatest(end - F.greatest(done["end"], span["start"]), F.lit(0))
        return F.struct((done["covered"] + new).alias("covered"), F.greatest(done["end"], end).alias("end"))

    return F.aggregate(F.array_sort(spans), state, add, lambda done: done["covered"])


def find_contamination(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
    item_text_col: str = "text", window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """How much of every document consists of benchmark windows.

    Returns ``id_col, n_words, n_hit, item_ids`` per row of ``docs``: its words, those inside
    an occurrence of a window, and the sorted distinct ids (as text) of the items that the
    windows come from. A null text has no words; items without words or with a null text
    match nothing. Repeated rows get equal results. Other columns are ignored.
    """
    return _contamination(docs, items, id_col, text_col, item_col, item_text_col, window_words).drop("digest")


def _digest(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _contamination(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
    item_text_col: str = "text", window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """``find_contamination`` with the ``digest`` of each row's text."""
    known = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    digest = _digest(F.col("text")).alias("digest")
    texts = known.select("id", digest, words_of(F.col("text")).alias("words"))
    windows = materialize(item_windows(items, item_col, item_text_col, window_words), "benchmark-windows")
    windows = materialize(rarest_words(windows, texts), "benchmark-windows")
    hits = find_windows(texts, windows).groupBy("id", "digest").agg(
        F.collect_set(F.struct("start", "length")).alias("spans"), F.array_distinct(F.flatten(F.collect_set("item_ids"))).alias("item_ids")
    )
    hits = hits.select(F.col("id").alias("hit_id"), F.col("digest").alias("hit_digest"), _covered(F.col("spans")).alias("n_hit"), "item_ids")
    counted = known.select("id", digest, F.regexp_count("text", F.lit(_WORD)).alias("n_words"))
    same = F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("digest") == F.col("hit_digest"))
    return counted.join(hits, same, "left").select(
        F.col("id").alias(id_col),
        F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.array_sort(F.coalesce("item_ids", F.array().cast("array<string>"))).alias("item_ids"),
        "digest",
    )


def is_contaminated() -> Column:
    """At least one word in twenty lies inside a benchmark window."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark contamination of every document, with a digest of the items found in it."""
    found = find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), is_contaminated().alias("contaminated"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` without the documents that benchmark windows make up a twentieth of.

    Rows are judged by id and text together, so repeated rows go or stay together, and a null id
    is one id. A null text has no words and stays.
    """
    known_id, known_digest = free_name(docs, "_id"), free_name(docs, "_digest")
    found = _contamination(docs, read_table(spark, data_dir, "benchmark")).filter(is_contaminated())
    found = found.select(F.col("doc_id").alias(known_id), F.col("digest").alias(known_digest)).distinct()
    same = F.col("doc_id").eqNullSafe(F.col(known_id)) & (_digest(F.col("text")) == F.col(known_digest))
    return docs.join(found, same, "left_anti").select(*docs.columns)
