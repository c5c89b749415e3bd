"""Training sequences that put related documents side by side.

Documents are tokenised and dealt over shards of bounded size by their most telling terms, so
that related ones meet however many shards there are. Each shard has its own BM25 inverted
index, with term statistics from all documents. A sequence starts from a seed
document; the index returns the unused documents most similar to it, which fill the rest of
the window. The one that doesn't fit is cut, and what is left of it seeds the next sequence,
so only a shard's last sequence has padding.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablewash.llm.common import byte_letters, tokenizer_path
from tablewash.llm.topics import TopicTree, distinct_terms, sample_size, topic_vectors
from tablewash.session import materialize
from tablewash.sources import read_table

SEQUENCE_TOKENS = 4096
END_ID = 2
SHARD_TOKENS = 2_000_000
# What a document adds to a shard besides its tokens, in tokens.
DOCUMENT_COST = 50
# Terms in at least one of so many documents have a row with every document's weight.
COMMON_TERM = 16
BM25_K1, BM25_B = 1.2, 0.75
CACHED_WORDS = 500_000
LONGEST_CACHED_WORD = 64
# How the vocabulary splits words further, and how it spells the end of a part.
_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+|\r")
# Stands between words that are encoded together; no word holds it.
_BETWEEN_WORDS = "\r"
_WORD_END = "</w>"
# Characters from the first one on lie beyond the basic plane; no letters are known after the last.
FIRST_ASTRAL, LAST_TRIED = "\U00010000", 0x34000
# Texts with one of these go to the tokenizer whole: separators that Python sees otherwise, a
# letter whose lower case depends on its neighbours, and the start of a special token.
_PECULIAR = ("\x1c", "\x1d", "\x1e", "\x1f", "\x85", "Σ", "<|")


def _word_encoding(tokenizer: Tokenizer) -> tiktoken.Encoding:
    """The tokenizer's merges for single words, each of which must end in a line break.

    The vocabulary spells bytes as letters and marks the end of a word; here the line break is
    that mark, which no word holds.
    """
    byte_of = byte_letters()
    special = tokenizer.get_added_tokens_decoder()
    ranks = {}
    for token, rank in tokenizer.get_vocab().items():
        if rank not in special:
            spelt = token.removesuffix(_WORD_END)
            ranks[bytes(map(byte_of.__getitem__, spelt)) + b"\n" * (spelt != token)] = rank
    return tiktoken.Encoding("words", pat_str=r"[^\n]+\n", mergeable_ranks=ranks, special_tokens={})


class WordIds:
    """Token ids of texts under a tokenizer that lowers case and never joins words.

    White space separates words for good, so each distinct word is encoded once and its ids
    come from a bounded cache afterwards.
    """

    def __init__(self, tokenizer: Tokenizer, max_cached: int = CACHED_WORDS, odd: str = ""):
        self._tokenizer, self._max = tokenizer, max_cached
        # Texts with one of these go to the tokenizer whole. The pattern is quick, but also finds
        # every character beyond the basic plane.
        self._odd = frozenset(odd)
        self._maybe_odd = re.compile("[" + "".join(c for c in odd if c < FIRST_ASTRAL) + f"{FIRST_ASTRAL}-\U0010ffff]")
        self.dtype = np.dtype("<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._known: dict[str, bytes] = {}
        self._encode_parts = _word_encoding(tokenizer).encode_ordinary
        self._between = self._encode_parts(_BETWEEN_WORDS + "\n")[0]

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        """The packed ids of each word, from one pass over all of them."""
        parts = _PARTS.findall(f" {_BETWEEN_WORDS} ".join([*words, ""]))
        ids = np.array(self._encode_parts("\n".join([*parts, ""])), self.dtype)
        ends = np.flatnonzero(ids == self._between)
        packed, size = ids.tobytes(), self.dtype.itemsize
        return {w: packed[a:b] for w, a, b in zip(words, [0, *((ends + 1) * size).tolist()], (ends * size).tolist())}

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        odd = any(mark in text for mark in _PECULIAR)
        if not (odd or text.isascii()):
            odd = self._maybe_odd.search(text) is not None and not self._odd.isdisjoint(text)
        if odd:
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()
        return b"".join(self.encode_words(text))

    def encode_words(self, text: str) -> list[bytes]:
        """The packed ids of each word of a text without odd characters."""
        words = (text if text.isascii() else unicodedata.normalize("NFC", text)).lower().split()
        found = list(map(self._known.get, words))
        if missed := [i for i, ids in enumerate(found) if ids is None]:
            new = self._encode_words(list({words[i] for i in missed}))
            for i in missed:
                found[i] = new[words[i]]
            if len(self._known) + len(new) > self._max:
                self._known = {}
            if len(new) <= self._max:
                self._known.update((w, ids) for w, ids in new.items() if len(w) <= LONGEST_CACHED_WORD)
        return found


@lru_cache(maxsize=1)
def odd_characters(tokenizer_file: str) -> str:
    """Characters that the tokenizer sees otherwise than Python, whose tables know other letters.

    Every character that either may know is tried between two letters.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    chars = [c for c in map(chr, [*range(128, 0xD800), *range(0xE000, LAST_TRIED)]) if not c.isspace() and c not in _PECULIAR]
    words = [f"a{c}a" for c in chars]
    ours = WordIds(tokenizer, max_cached=0)
    found = ours.encode_words("\n".join(words))
    theirs = tokenizer.encode_batch(words, add_special_tokens=False)
    return "".join(c for c, mine, other in zip(chars, found, theirs) if mine != np.array(other.ids, ours.dtype).tobytes())


@lru_cache(maxsize=1)
def _worker_word_ids(tokenizer_file: str, odd: str) -> WordIds:
    """One encoder for all tasks of a Python worker, so that its cache stays warm."""
    return WordIds(Tokenizer.from_file(tokenizer_file), odd=odd)


def token_ids(text: Column, tokenizer_file: str | None = None, end_id: int = END_ID) -> Column:
    """The packed token ids of whole texts with ``end_id`` after each; a null text has only that."""

    odd = odd_characters(tokenizer_path(tokenizer_file, "word_bpe_49k.json"))

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = _worker_word_ids(tokenizer_path(tokenizer_file, "word_bpe_49k.json"), odd)
        end = np.array([end_id], words.dtype).tobytes()
        for texts in batches:
            yield pd.Series([words.encode(t) + end for t in texts], dtype=object)

    return encode(text)


def term_statistics(tokens: DataFrame, vocabulary: int, dtype: np.dtype) -> tuple[np.ndarray, int, int]:
    """In how many documents each token id occurs, the number of documents, and of tokens."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, seen, docs, total = np.zeros(vocabulary, np.int64), np.zeros(vocabulary, bool), 0, 0
        for batch in batches:
            for packed in batch["ids"]:
                ids = np.frombuffer(packed, dtype)
                found[distinct_terms(ids, seen)] += 1
                docs, total = docs + 1, total + len(ids)
        at = np.flatnonzero(found)
        yield pd.DataFrame({"term": np.concatenate([at, [-1, -2]]), "n": np.concatenate([found[at], [docs, total]])})

    counted = tokens.select("ids").mapInPandas(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n"))
    by_term = {row["term"]: row["n"] for row in counted.collect()}  # at most one row per vocabulary entry
    docs, total = by_term.pop(-1, 0), by_term.pop(-2, 0)
    frequency = np.zeros(vocabulary)
    frequency[list(by_term)] = list(by_term.values())
    return frequency, docs, total


class LexicalIndex:
    """BM25 inverted index over the documents of one shard."""

    def __init__(self, docs: list[np.ndarray], idf: np.ndarray, mean_length: float):
        lengths = np.array([len(d) for d in docs])
        key = np.repeat(np.arange(len(docs)), lengths) * len(idf) + np.concatenate(docs)
        key.sort()
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        key, tf = key[first], np.diff(first, append=len(key))
        doc, term = np.divmod(key, len(idf))
        norm = BM25_K1 * (1 - BM25_B + BM25_B * lengths[doc] / mean_length)
        weight = idf[term] * tf * (BM25_K1 + 1) / (tf + norm)
        self._term = term  # by document, to make queries from
        self._doc_at = np.searchsorted(doc, np.arange(len(docs) + 1))
        order = np.argsort(term, kind="stable")
        self._posting_doc, self._posting_weight = doc[order].astype(np.int32), weight[order].astype(np.float32)
        self._posting_at = np.searchsorted(term[order], np.arange(len(idf) + 1)).tolist()
        self._docs = len(docs)
        self._rows = {}
        for t in np.flatnonzero(np.diff(self._posting_at) * COMMON_TERM >= len(docs)).tolist():
            mine = slice(self._posting_at[t], self._posting_at[t + 1])
            self._rows[t] = np.zeros(len(docs), np.float32)
            self._rows[t][self._posting_doc[mine]] = self._posting_weight[mine]

    def scores(self, seed: int) -> np.ndarray:
        """Similarity of every document of the shard to ``seed``."""
        total, rare = np.zeros(self._docs, np.float32), []
        for t in self._term[self._doc_at[seed] : self._doc_at[seed + 1]].tolist():
            if t in self._rows:
                total += self._rows[t]
            else:
                rare.append(slice(self._posting_at[t], self._posting_at[t + 1]))
        if rare:
            docs, weights = (np.concatenate([of[at] for at in rare]) for of in (self._posting_doc, self._posting_weight))
            total += np.bincount(docs, weights, minlength=self._docs)
        return total


def most_similar_first(similar: np.ndarray, docs: np.ndarray) -> Iterator[int]:
    """``docs`` by falling similarity, then by number; only as many are sorted as are taken."""
    take = 64
    while len(docs):
        scores = similar[docs]
        if take < len(docs):
            least = np.partition(scores, len(docs) - take)[len(docs) - take]
            above, ties = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
            chosen = np.concatenate([above, ties[: take - len(above)]])
        else:
            chosen = np.arange(len(docs))
        yield from docs[chosen[np.lexsort((docs[chosen], -scores[chosen]))]].tolist()
        docs, take = np.delete(docs, chosen), take * 4


def pack_shard(docs: list[np.ndarray], index: LexicalIndex, size: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` that fill windows of ``size``."""
    unused = np.ones(len(docs), bool)
    sequence, offset, first = 0, 0, 0
    neighbours: Iterator[int] = iter(())
    for _ in range(len(docs)):
        if offset:  # the unused document that is most similar to the window's seed
            doc = next(neighbours)
        else:
            while not unused[first]:
                first += 1
            doc = first
        unused[doc] = False
        if not offset and len(docs[doc]) < size:
            neighbours = most_similar_first(index.scores(doc), np.flatnonzero(unused))
        start = 0
        while start < len(docs[doc]):
            length = min(len(docs[doc]) - start, size - offset)
            yield doc, start, length, sequence, offset
            start, offset = start + length, offset + length
            if offset == size:
                sequence, offset = sequence + 1, 0
                if 0 < len(docs[doc]) - start < size:
                    neighbours = most_similar_first(index.scores(doc), np.flatnonzero(unused))


def _shard_of(tokens: DataFrame, idf: np.ndarray, dtype: np.dtype, n_docs: int, n_tokens: int, shard_tokens: int) -> Column:
    """The shard of each row of ``tokens``: rows with the same telling terms share one."""
    # Documents count as well as tokens, so that a shard of very short ones stays small too.
    total = n_tokens + n_docs * DOCUMENT_COST
    if total <= shard_tokens:
        return F.lit(0).cast("long")

    def vectors_of(packed: pd.Series) -> np.ndarray:
        return topic_vectors([np.frombuffer(ids, dtype) for ids in packed], idf)

    @F.pandas_udf("binary")
    def vector(packed: pd.Series) -> pd.Series:
        return pd.Series([v.tobytes() for v in vectors_of(packed).astype(np.float16)], dtype=object)

    row = F.xxhash64("id", "ids")
    share = min(1.0, sample_size(total / shard_tokens) / n_docs)
    picked = tokens.withColumn("row", row).filter(F.pmod("row", F.lit(1 << 30)) < int(share * (1 << 30)))
    sample = picked.select("row", F.octet_length("ids").alias("size"), vector("ids").alias("vector")).toPandas().sort_values("row")
    vectors = np.frombuffer(b"".join(sample["vector"]), np.float16).reshape(len(sample), -1).astype(np.float32)
    sizes = sample["size"].to_numpy(float) / dtype.itemsize + DOCUMENT_COST
    tree = TopicTree(vectors, sizes * (total / max(sizes.sum(), 1)), shard_tokens)

    @F.pandas_udf("long")
    def shard(packed: pd.Series, rows: pd.Series) -> pd.Series:
        return pd.Series(tree.group_of(vectors_of(packed), rows.to_numpy()))

    return shard("ids", row)


def pack_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SEQUENCE_TOKENS,
    end_id: int = END_ID, tokenizer_file: str | None = None, shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Packs all documents into sequences of at most ``size`` tokens.

    Returns one row per piece: ``id_col, start, length, token_ids, doc_tokens, sequence_id,
    offset``, where ``token_ids`` is the piece itself as packed little-endian 32-bit numbers. Every token of every row lies in exactly one piece, and pieces fill a sequence
    without gaps. A null text counts as empty and still has its end token. Ids must be longs;
    repeated ids are packed row by row. Other columns of ``docs`` are ignored. Related documents
    are looked for within shards of about ``shard_tokens`` tokens (``DOCUMENT_COST`` more for each
    document), which hold what is alike.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_file, "word_bpe_49k.json"))
    dtype, vocabulary = WordIds(tokenizer).dtype, tokenizer.get_vocab_size()
    tokens = materialize(
        docs.select(F.col(id_col).cast("long").alias("id"), token_ids(F.col(text_col), tokenizer_file, end_id).alias("ids")), "token-ids"
    )
    frequency, n_docs, n_tokens = term_statistics(tokens, vocabulary, dtype)
    idf = np.log1p((n_docs - frequency + 0.5) / (frequency + 0.5))
    mean_length = n_tokens / max(n_docs, 1)

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["id", "ids"], ignore_index=True)
        ids = [np.frombuffer(packed, dtype) for packed in rows["ids"]]
        pieces = pd.DataFrame(
            list(pack_shard(ids, LexicalIndex(ids, idf, mean_length), size)), columns=["doc", "start", "length", "sequence", "offset"]
        )
        parts = [ids[d][s : s + n].astype("<u4").tobytes() for d, s, n in zip(pieces["doc"], pieces["start"], pieces["length"])]
        return pd.DataFrame(
            {
                "id": rows["id"].to_numpy()[pieces["doc"]],
                "start": pieces["start"],
                "length": pieces["length"],
                "token_ids": pd.Series(parts, dtype=object),
                "doc_tokens": np.array([len(i) for i in ids])[pieces["doc"]],
                "sequence_id": (int(rows["shard"].iloc[0]) << 32) + pieces["sequence"],
                "offset": pieces["offset"],
            }
        )

    schema = "id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"
    packed = tokens.withColumn("shard", _shard_of(tokens, idf, dtype, n_docs, n_tokens, shard_tokens)).groupBy("shard").applyInPandas(pack, schema)
    return packed.withColumnRenamed("id", id_col)


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens, with a checksum of each piece's token ids."""
    packed = pack_documents(read_table(spark, data_dir, "documents"))
    return packed.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def pack_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of ``docs`` packed into training sequences; odd rows as in ``pack_documents``."""
    return pack_documents(docs)
