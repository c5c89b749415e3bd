"""Token counts of whole texts without tokenising every word again.

A byte-level BPE tokenizer never joins a word with the space-led word after it, so the token
count of a text is the sum of its words' lengths in tokens. Lengths come from two tiers on the
map side: a broadcast table of the corpus's most frequent words, and behind it a cache in each
Python worker that the tokenizer fills on a miss. No word is ever shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablewash.llm.common import byte_letters, tokenizer_path
from tablewash.sources import read_table

# How the byte-level BPE vocabulary splits a text before it merges bytes, and its one special token.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END_OF_TEXT = "<|endoftext|>"

FREQUENT_WORDS = 10_000
TRACKED_WORDS = 50_000
CACHED_WORDS = 300_000
# Longer words are encoded each time, so that the cache's memory is bounded.
LONGEST_CACHED_WORD = 64
# Sketches are merged in steps, so that no task reads those of all others.
_SKETCH_GROUPS = (4096, 64)
# The only spaces at which a text may be cut if white space stands in rows.
_WORD_BREAK = re.compile(r" (?=\S)")


def read_encoding(tokenizer_file: str | None = None) -> tiktoken.Encoding:
    """The merges of a byte-level tokenizer file, whose token ids follow the order of its merges."""
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_file, "byte_bpe_50k.json"))
    byte_of, special = byte_letters(), tokenizer.get_added_tokens_decoder()
    ranks = {bytes(map(byte_of.__getitem__, t)): rank for t, rank in tokenizer.get_vocab().items() if rank not in special}
    return tiktoken.Encoding("byte-bpe", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


class _Lengths(dict):
    """Lengths by word; words that it lacks count as 0 and are noted down."""

    def __init__(self, lengths: dict[str, int]):
        super().__init__(lengths)
        self.missed: list[str] = []

    def __missing__(self, word: str) -> int:
        self.missed.append(word)
        return 0


def _in_a_row(word: str) -> bool:
    """Whether the space before the word is one of several white-space characters in a row."""
    return not word or word[0].isspace()


class WordLengths:
    """Lengths in tokens of words with the space before them: a fixed tier and a bounded cache."""

    def __init__(self, encoding: tiktoken.Encoding, frequent: dict[str, int], max_cached: int = CACHED_WORDS):
        self._encoding = encoding
        self._frequent = {w: n for w, n in frequent.items() if not _in_a_row(w)}
        self._max = max_cached + len(self._frequent)
        self._known = _Lengths(self._frequent)

    def _sum(self, words: list[str]) -> int | None:
        """Tokens of the words, each by itself; None if white space makes some depend on others."""
        total = sum(map(self._known.__getitem__, words))
        if missed := self._known.missed:
            self._known.missed = []
            distinct = set(missed)
            if any(map(_in_a_row, distinct)):
                return None
            lengths = {w: len(self._encoding.encode_ordinary(f" {w}")) for w in distinct}
            total += sum(map(lengths.__getitem__, missed))
            if len(self._known) + len(lengths) > self._max:
                self._known = _Lengths(self._frequent)
            if len(lengths) <= self._max:
                self._known.update((w, n) for w, n in lengths.items() if len(w) <= LONGEST_CACHED_WORD)
        return total

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if END_OF_TEXT in text:
            return len(self._encoding.encode(text, allowed_special="all"))
        first, *words = text.split(" ")
        total = self._sum(words)
        if total is None:
            first, *words = _WORD_BREAK.split(text)
            total = self._sum(words)
        return total + len(self._encoding.encode_ordinary(first))


def frequent_words(texts: DataFrame, text_col: str, k: int = FREQUENT_WORDS) -> list[str]:
    """The at most ``k`` most frequent words of all texts, from a mergeable sketch.

    Each task keeps a summary of at most ``TRACKED_WORDS`` words and only the summaries meet, so
    the cost on the driver doesn't depend on the corpus. Words over ``LONGEST_CACHED_WORD``
    characters are left out, which bounds the summaries' memory too.
    """
    words = texts.select(F.explode(F.split(text_col, " ")).alias("word"), F.spark_partition_id().alias("part"))
    words = words.filter(F.length("word") <= LONGEST_CACHED_WORD)
    sketches = words.groupBy(F.col("part") % _SKETCH_GROUPS[0]).agg(F.expr(f"approx_top_k_accumulate(word, {TRACKED_WORDS})").alias("sketch"))
    merged = F.expr(f"approx_top_k_combine(sketch, {TRACKED_WORDS})").alias("sketch")
    sketches = sketches.toDF("part", "sketch").groupBy(F.col("part") % _SKETCH_GROUPS[1]).agg(merged)
    # Grouping by a constant gives no row, instead of an unusable sketch, for an empty table.
    row = sketches.groupBy(F.lit("all")).agg(merged).select(F.expr(f"approx_top_k_estimate(sketch, {k})").alias("top")).first()
    return [found["item"] for found in row["top"] if found["item"]] if row else []


def token_count(spark: SparkSession, text: Column, frequent: list[str], tokenizer_file: str | None = None) -> Column:
    """Token count of ``text`` under a byte-level BPE vocabulary; null and empty texts have 0."""
    encoding = read_encoding(tokenizer_file)
    # At most FREQUENT_WORDS entries.
    table = spark.sparkContext.broadcast({w: len(encoding.encode_ordinary(f" {w}")) for w in frequent})

    @F.pandas_udf("long")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lengths = WordLengths(read_encoding(tokenizer_file), table.value)
        for texts in batches:
            yield pd.Series([lengths.count(t) for t in texts], dtype="int64")

    return counts(text)


def count_tokens(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", limit: int = 1024, tokenizer_file: str | None = None
) -> DataFrame:
    """``id_col, n_bytes, n_tokens, over_limit`` of every row, repeated rows included.

    ``n_bytes`` is the UTF-8 length and ``over_limit`` tells texts of more than ``limit``
    tokens. A null text counts as empty. Other columns of ``docs`` are ignored. A special
    token's string inside a text counts as that one token, as the tokenizer has it.
    """
    texts = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    frequent = frequent_words(texts, "_text")
    n_tokens = token_count(docs.sparkSession, F.col("_text"), frequent, tokenizer_file)
    counted = texts.select(id_col, F.octet_length("_text").cast("long").alias("n_bytes"), n_tokens.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 1,024."""
    return count_tokens(read_table(spark, data_dir, "documents"))
