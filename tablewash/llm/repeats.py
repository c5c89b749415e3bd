"""Removal of passages that repeat an earlier document, found with run-length text indexes.

Every window of ``length`` bytes that also starts in a document with a smaller id is marked,
exactly, however the copies are spread over the corpus:

1. *Anchors.* Each window picks the piece of ``ANCHOR_BYTES`` in it with the smallest hash.
   Equal windows pick equal pieces, so only windows whose anchor occurs in another document
   can repeat one. Neighbouring windows mostly share an anchor; such a stretch is handled as
   one string. Around anchors that very many documents have, each window goes by itself.
2. *Index.* The stretches around equal anchors, or equal single windows, meet in one place, which sorts their windows
   and keeps a run-compressed Burrows-Wheeler transform: windows that stay side by side when
   the text is followed one byte backwards form a run, and only the run's first row is kept,
   with the row it leads to and the earliest document of that window as sample.
3. *Matching.* All stretches are streamed backwards through the runs at once. Wherever the
   sample names an earlier document, the window is a match of full length.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.llm.common import free_name
from tablewash.session import materialize
from tablewash.sources import read_table

REPEAT_BYTES = 50
ANCHOR_BYTES = 24
# Distinct anchors that one task compares, on average.
ANCHORS_PER_GROUP = 1_000_000
# Stretches around one anchor from which its windows are dealt out one by one, and the share of
# the texts in which they are counted.
COMMON_ANCHOR = 50_000
COUNTED_SHARE = 0.01
_SLAB = 1 << 18
_PART_BYTES = 1 << 23
# At most about so many anchors count as common, however large the corpus.
MOST_COMMON_ANCHORS = 1_000_000
# Text that one task cuts into stretches at a time, on average.
_BUCKET_BYTES = 1 << 24
# Text numbers of a part fit 16 bits.
_PART_TEXTS = 50_000
_POSITION = np.uint64((1 << 20) - 1)
_MULTIPLIERS = [np.uint64(m) for m in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def _words_at(data: np.ndarray, offset: int, count: int) -> np.ndarray:
    """The 8 bytes at each of ``count`` positions from ``offset``, as numbers."""
    return np.ndarray((count,), "<u8", data, offset, (1,)).copy()


def _anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``ANCHOR_BYTES`` bytes at every position."""
    count = len(data) - ANCHOR_BYTES + 1
    mixed = np.zeros(count, np.uint64)
    for offset in range(0, ANCHOR_BYTES, 8):
        mixed += _words_at(data, offset, count)
        mixed *= _MULTIPLIERS[0]
        mixed ^= mixed >> np.uint64(32)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(29)
    return mixed * _MULTIPLIERS[2]


def _smallest_within(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def anchored_stretches(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, first window, window count and anchor hash of each stretch of windows."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    found = []
    for at in range(0, len(data) - length + 1, _SLAB):
        part = data[at : at + _SLAB + length - 1]
        hashes = _anchor_hashes(part)
        # The position in the low bits breaks ties and tells where the smallest hash lies.
        ranked = (hashes & ~_POSITION) | np.arange(len(hashes), dtype=np.uint64)
        anchor = (_smallest_within(ranked, length - ANCHOR_BYTES + 1) & _POSITION).astype(np.int64)
        new = np.flatnonzero(anchor[1:] != anchor[:-1]) + 1
        texts_here = starts[np.searchsorted(starts, at) : np.searchsorted(starts, at + len(anchor))] - at
        first = np.unique(np.concatenate([[0], new, texts_here]))
        found.append((first + at, np.append(first[1:], len(anchor)) + at, hashes[anchor[first]]))
    if not found:
        empty = np.zeros(0, np.int64)
        return empty, empty, empty, empty.astype(np.uint64)
    first, last, key = (np.concatenate(x) for x in zip(*found))
    text = np.searchsorted(ends, first, side="right")
    count = np.minimum(last, ends[text] - length + 1) - first
    inside = count > 0
    text, first = text[inside], first[inside]
    return text, first - starts[text], count[inside], key[inside]


def _in_parts(batch: pd.DataFrame, column: str) -> Iterator[pd.DataFrame]:
    """The batch in parts of a few megabytes of text and at most ``_PART_TEXTS`` texts."""
    part = np.cumsum([len(t) for t in batch[column]]) // _PART_BYTES
    for _, rows in batch.groupby([part, np.arange(len(batch)) // _PART_TEXTS], sort=False):
        yield rows


def _by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each value that occurs, with the places where it does."""
    order = np.argsort(values, kind="stable")
    edges = np.flatnonzero(np.append(True, values[order[1:]] != values[order[:-1]])) if len(values) else np.zeros(0, int)
    for a, b in zip(edges, np.append(edges[1:], len(values))):
        yield int(values[order[a]]), order[a:b]


def _shared_anchors(texts: DataFrame, length: int, groups: int, buckets: int) -> DataFrame:
    """``bucket, rows, anchors``: the anchors of texts that occur in other texts too.

    Anchors travel as packed numbers. Those that several texts of one part share are settled
    there and go on only once, so a passage found everywhere doesn't pile up in one group.
    What comes back is packed by ``bucket``, the text's row number modulo ``buckets``.
    """

    def list_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in _in_parts(batch, "text"):
                text, _, _, key = anchored_stretches(part["text"].tolist(), length)
                row = part["row"].to_numpy()
                order = np.lexsort((text, key))
                text, key = text[order], key[order]
                once = np.ones(len(key), bool)
                once[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1])
                text, key = text[once], key[once]
                distinct, first, count = np.unique(key, return_index=True, return_counts=True)
                known = np.repeat(count > 1, count)
                out = []
                for at in range(0, int(known.sum()), _PART_TEXTS):
                    some = np.flatnonzero(known)[at : at + _PART_TEXTS]
                    settled = (key[some] >> np.uint64(32)).astype(np.uint32)
                    out.append((int(key[some[0]] % np.uint64(groups)), row[text[some]].tobytes(), None, settled.tobytes()))
                # A settled anchor is listed with a text number of its own, which marks it.
                owner = np.where(count > 1, len(row), text[first]).astype(np.uint32)
                group = distinct % np.uint64(groups)
                short = (distinct >> np.uint64(32)).astype(np.uint32)
                for g, mine in _by_value(group):
                    members, local = np.unique(owner[mine], return_inverse=True)
                    rows = np.append(row, 0)[members]
                    marked = np.where(members[local] == len(row), np.uint16(65535), local.astype(np.uint16))
                    out.append((g, rows.astype(np.int64).tobytes(), marked.astype("<u2").tobytes(), short[mine].tobytes()))
                yield pd.DataFrame(out, columns=["group", "rows", "owners", "keys"])

    def compare(lists: pd.DataFrame) -> pd.DataFrame:
        settled = lists["owners"].isna()
        rows = [np.frombuffer(r, np.int64) for r in lists["rows"][settled]]
        keys = [np.frombuffer(k, np.uint32) for k in lists["keys"][settled]]
        lists = lists[~settled]
        if len(lists):
            key = np.concatenate([np.frombuffer(k, np.uint32) for k in lists["keys"]])
            owners = [np.frombuffer(o, np.uint16) for o in lists["owners"]]
            marked = np.concatenate([o == 65535 for o in owners])
            owned = [np.append(np.frombuffer(r, np.int64), 0) for r in lists["rows"]]
            row = np.concatenate([r[np.minimum(o, len(r) - 1)] for r, o in zip(owned, owners)])
            order = np.argsort(key, kind="stable")
            key, row, marked = key[order], row[order], marked[order]
            same = key[1:] == key[:-1]
            repeated = (np.append(same, False) | np.append(False, same)) & ~marked
            rows.append(row[repeated])
            keys.append(key[repeated])
        row, key = np.concatenate(rows), np.concatenate(keys)
        packed = [(i, row[at].tobytes(), key[at].tobytes()) for i, at in _by_value(row % buckets)]
        return pd.DataFrame(packed, columns=["bucket", "rows", "anchors"])

    listed = texts.select("row", "text").mapInPandas(list_anchors, "group int, rows binary, owners binary, keys binary")
    return listed.groupBy("group").applyInPandas(compare, "bucket long, rows binary, anchors binary")


def _common_anchors(texts: DataFrame, length: int, stretches: float = 0) -> np.ndarray:
    """Anchors with about ``COMMON_ANCHOR`` stretches or more, estimated from a share of the texts.

    With so many ``stretches`` in all that more than ``MOST_COMMON_ANCHORS`` could be common, the bar
    rises, so that their list stays small enough for the driver and every task.

    The estimate only decides how work is dealt out; results don't depend on it.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in _in_parts(batch, "text"):
                key, n = np.unique(anchored_stretches(part["text"].tolist(), length)[3], return_counts=True)
                yield pd.DataFrame({"anchor": key.view(np.int64), "n": n})

    some = texts.filter(F.pmod(F.xxhash64("row"), F.lit(1 << 20)) < int(COUNTED_SHARE * (1 << 20))).select("text")
    counted = some.mapInPandas(count, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    bar = max(COMMON_ANCHOR, stretches / MOST_COMMON_ANCHORS)
    common = counted.filter(F.col("n") >= bar * COUNTED_SHARE).select("anchor").collect()
    return np.array([r["anchor"] for r in common], np.int64).view(np.uint64)


def _repeated_already(stretches: list[bytes], docs: np.ndarray) -> np.ndarray:
    """Which stretches an earlier document of the same list has as a whole."""
    earliest: dict[bytes, int] = {}
    for stretch, doc in zip(stretches, docs.tolist()):
        if earliest.get(stretch, doc) >= doc:
            earliest[stretch] = doc
    return np.array([earliest[s] for s in stretches], np.int64) < docs


def _suspect_stretches(suspects: DataFrame, anchors: DataFrame, length: int, groups: int, common: np.ndarray) -> DataFrame:
    """The stretches of windows whose anchor other texts have too, packed by anchor ``group``.

    A stretch that an earlier document of the same bucket has as well is settled already: it
    goes on as a finished span (``stretches`` is null, ``counts`` has the windows).

    What is left around ``common`` anchors is cut into single windows. Of equal ones only the
    bucket's earliest goes on, to a group that the window itself picks, so neither a passage
    found everywhere nor the texts around it pile up in one group.
    """

    def cut(docs: pd.DataFrame, shared: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(docs) and len(shared):
            unpack = zstandard.ZstdDecompressor().decompress
            docs = docs.drop_duplicates("row").sort_values("row", ignore_index=True)
            rows, ids = docs["row"].to_numpy(), docs["doc"].to_numpy()
            texts = [unpack(t) for t in docs["packed"]]
            text, first, count, key = anchored_stretches(texts, length)
            # Text number and anchor together, so that one search serves all texts.
            owner = np.searchsorted(rows, np.frombuffer(b"".join(shared["rows"]), np.int64)).astype(np.uint64)
            wanted = np.frombuffer(b"".join(shared["anchors"]), np.uint32) | (owner << np.uint64(32))
            hit = np.isin((key >> np.uint64(32)) | (text.astype(np.uint64) << np.uint64(32)), wanted)
            text, first, count, key = text[hit], first[hit], count[hit], key[hit]
            pieces = [texts[t][s : s + n + length - 1] for t, s, n in zip(text.tolist(), first.tolist(), count.tolist())]
            settled = _repeated_already(pieces, ids[text])
            group = ((key >> np.uint64(20)) % np.uint64(groups)).astype(np.int64)
            single = np.isin(key, common) & ~settled
            if single.any():
                times = np.where(single, count, 1)
                of = np.repeat(np.arange(len(times)), times)
                shift = np.arange(len(of)) - (np.cumsum(times) - times)[of]
                single, text, first, settled, group = single[of], text[of], first[of] + shift, settled[of], group[of]
                count = np.where(single, 1, count[of])
                pieces = [pieces[i][j : j + length] if cut else pieces[i] for i, j, cut in zip(of.tolist(), shift.tolist(), single.tolist())]
                alone = np.flatnonzero(single)
                windows = [pieces[i] for i in alone.tolist()]
                settled[alone] = _repeated_already(windows, ids[text[alone]])
                group[alone] = [zlib.crc32(w) % groups for w in windows]
            done = np.flatnonzero(settled)
            if len(done):
                # Stretches that follow each other in a text make one span.
                t, s, e = text[done], first[done], first[done] + count[done]
                new = np.append(True, (t[1:] != t[:-1]) | (s[1:] != e[:-1]))
                begin = np.flatnonzero(new)
                end = np.append(begin[1:], len(t)) - 1
                out.append((int(rows[0] % groups), rows[t[begin]].tobytes(), None, s[begin].tobytes(), (e[end] - s[begin]).tobytes(), None))
            left = np.flatnonzero(~settled)
            left = left[np.argsort(group[left], kind="stable")]
            compress = zstandard.ZstdCompressor(level=1).compress
            edges = np.flatnonzero(np.diff(group[left], prepend=-1))
            for a, b in zip(edges, np.append(edges[1:], len(left))):
                at = left[a:b]
                joined = compress(b"".join([pieces[i] for i in at.tolist()]))
                out.append((int(group[at[0]]), rows[text[at]].tobytes(), ids[text[at]].tobytes(), first[at].tobytes(), count[at].tobytes(), joined))
        return pd.DataFrame(out, columns=["group", "rows", "docs", "starts", "counts", "stretches"])

    return (
        suspects.groupBy("bucket")
        .cogroup(anchors.groupBy("bucket"))
        .applyInPandas(cut, "group long, rows binary, docs binary, starts binary, counts binary, stretches binary")
    )


class RunIndex:
    """Run-compressed Burrows-Wheeler transform of all windows of a set of short strings."""

    def __init__(self, strings: list[bytes], docs: np.ndarray, length: int):
        sizes = np.array([len(s) for s in strings])
        counts = sizes - length + 1
        data = np.frombuffer(b"".join(strings), np.uint8)
        string = np.repeat(np.arange(len(strings)), counts)
        offset = np.arange(len(string)) - np.repeat(np.cumsum(counts) - counts, counts)
        place = offset + (np.cumsum(sizes) - sizes)[string]
        words = np.ndarray((len(data) - 7,), ">u8", data, 0, (1,))
        lead = words[place].astype(np.uint64)
        rest = np.zeros(len(place), np.uint64)
        for at in [*range(8, length - 7, 8), length - 8]:
            rest += words[place + at]
            rest *= _MULTIPLIERS[0]
            rest ^= rest >> np.uint64(32)
        # By leading bytes, then by a hash of the others, then by string: equal windows adjoin,
        # and so do the windows before them wherever the preceding byte is the same.
        order = np.lexsort((rest, lead))
        lead, rest = lead[order], rest[order]
        differs = np.append(True, (lead[1:] != lead[:-1]) | (rest[1:] != rest[:-1]))
        classes = np.flatnonzero(differs)
        earliest = np.minimum.reduceat(docs[string[order]], classes)
        row_of = np.empty(len(order), np.int64)
        row_of[order] = np.arange(len(order))
        before = np.where(offset[order] > 0, row_of[order - 1], -2 * len(order))
        starts_run = differs | np.append(True, before[1:] != before[:-1] + 1)
        self.run_start = np.flatnonzero(starts_run)
        self.leads_to = before[self.run_start]
        self.earliest = earliest[np.cumsum(differs)[self.run_start] - 1]
        self.last_row = row_of[np.cumsum(counts) - 1]
        self.counts = counts

    def stream(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """String numbers, window offsets and earliest documents, from each string's end backwards."""
        string, row, offset = np.arange(len(self.counts)), self.last_row, self.counts - 1
        while len(string):
            run = np.searchsorted(self.run_start, row, side="right") - 1
            yield string, offset, self.earliest[run]
            row = self.leads_to[run] + row - self.run_start[run]
            more = offset > 0
            string, row, offset = string[more], row[more], offset[more] - 1


def repeated_spans(packed: pd.DataFrame, length: int) -> pd.DataFrame:
    """``row, start, end`` of the bytes that windows of earlier documents cover, for one group."""

    def column(rows: pd.DataFrame, name: str) -> np.ndarray:
        return np.frombuffer(b"".join(rows[name]), np.int64)

    def spans(row: np.ndarray, start: np.ndarray, windows: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"row": row, "start": start, "end": start + windows - 1 + length})

    finished = packed["stretches"].isna()
    done, rest = packed[finished], packed[~finished]
    out = [spans(column(done, "rows"), column(done, "starts"), column(done, "counts"))]
    if len(rest):
        row, doc, start, count = (column(rest, name) for name in ("rows", "docs", "starts", "counts"))
        joined = b"".join(map(zstandard.ZstdDecompressor().decompress, rest["stretches"]))
        ends = np.cumsum(count + length - 1).tolist()
        stretches = [joined[a:b] for a, b in zip([0, *ends], ends)]
        settled = _repeated_already(stretches, doc)
        out.append(spans(row[settled], start[settled], count[settled]))
        left = np.flatnonzero(~settled)
        row, doc, start = row[left], doc[left], start[left]
        index = RunIndex([stretches[i] for i in left.tolist()], doc, length)
        matched = np.zeros((len(left), int(index.counts.max()) + 2), bool)
        for string, offset, earliest in index.stream():
            matched[string, offset + 1] = earliest < doc[string]
        string, edge = np.nonzero(matched[:, 1:] != matched[:, :-1])
        string, first, last = string[::2], edge[::2], edge[1::2]
        out.append(spans(row[string], start[string] + first, last - first))
    return pd.concat(out)


def _packed(text: Column) -> Column:
    """Text bytes compressed for a shuffle."""

    @F.pandas_udf("binary")
    def pack(texts: pd.Series) -> pd.Series:
        compress = zstandard.ZstdCompressor(level=3).compress
        return pd.Series([compress(t) for t in texts], dtype=object)

    return pack(text)


def row_key(id_col: str, text_col: str) -> Column:
    """One number for id and text; only equal rows share it."""
    return F.xxhash64(_doc_number(id_col), _text_bytes(text_col))


def _doc_number(id_col: str) -> Column:
    return F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1))


def _text_bytes(text_col: str) -> Column:
    return F.coalesce(F.col(text_col), F.lit("")).cast("binary")


def find_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = REPEAT_BYTES) -> DataFrame:
    """``id_col, row, packed, spans`` for every row: its compressed text and the repeated byte ranges.

    ``row`` is a hash of id and text, see ``row_key``.

    ``spans`` is null or an array of ``start, end``, which may overlap. Ids must be longs; a
    null id counts as the largest. Rows with the same id don't repeat each other. A null text
    is empty. Other columns are ignored.
    """
    texts = docs.select(
        F.col(id_col).alias("id"), _doc_number(id_col).alias("doc"), _text_bytes(text_col).alias("text"), row_key(id_col, text_col).alias("row")
    )
    total, count = docs.agg(F.sum(F.octet_length(text_col)), F.count("*")).first()
    total = total or 0
    expected = total * 2 / (length - ANCHOR_BYTES + 2)  # stretches, of which each has its anchor
    groups = 1 + int(expected / ANCHORS_PER_GROUP)
    buckets = 1 + total // _BUCKET_BYTES
    long_enough = texts.filter(F.octet_length("text") >= length)
    anchors = _shared_anchors(long_enough, length, groups, buckets)
    suspects = long_enough.select(F.pmod("row", F.lit(buckets)).alias("bucket"), "row", "doc", _packed(F.col("text")).alias("packed"))
    common = _common_anchors(long_enough, length, expected) if count >= COMMON_ANCHOR else np.zeros(0, np.uint64)
    stretches = _suspect_stretches(suspects, anchors, length, groups * 2, common)
    spans = stretches.groupBy("group").applyInPandas(lambda rows: repeated_spans(rows, length), "row long, start long, end long")
    spans = materialize(spans.groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans")), "repeated-spans")
    return texts.select("id", "row", _packed(F.col("text")).alias("packed")).join(spans, "row", "left").select(F.col("id").alias(id_col), "row", "packed", "spans")


def _merged(spans: list | None) -> list[tuple[int, int]]:
    """Maximal ranges covered by overlapping or touching spans."""
    merged: list[tuple[int, int]] = []
    for span in sorted((s["start"], s["end"]) for s in (spans if spans is not None else [])):
        if merged and span[0] <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], span[1]))
        else:
            merged.append(span)
    return merged


def _without(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at:start])
        at = end
    return b"".join([*kept, text[at:]])


def _whole_characters(text: bytes, span: tuple[int, int]) -> tuple[int, int]:
    """The span without characters that it covers only in part."""
    start, end = span
    while start < end and text[start] & 0xC0 == 0x80:
        start += 1
    while end > start and end < len(text) and text[end] & 0xC0 == 0x80:
        end -= 1
    return start, end


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document that repeat an earlier one, and a digest of the rest."""

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def measure(packed: pd.Series, spans: pd.Series) -> pd.DataFrame:
        unpack, out = zstandard.ZstdDecompressor().decompress, []
        for text, found in zip(map(unpack, packed), map(_merged, spans)):
            out.append((len(text), sum(b - a for a, b in found), len(found), hashlib.sha256(_without(text, found)).hexdigest()))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    repeats = find_repeats(read_table(spark, data_dir, "documents"))
    return repeats.select("doc_id", measure("packed", "spans").alias("m")).select("doc_id", "m.*")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = REPEAT_BYTES) -> DataFrame:
    """``docs`` without the passages that repeat an earlier document.

    Characters that a passage covers only in part stay, so the text remains valid.
    """

    @F.pandas_udf("string")
    def rest(packed: pd.Series, spans: pd.Series) -> pd.Series:
        unpack, out = zstandard.ZstdDecompressor().decompress, []
        for text, found in zip(map(unpack, packed), map(_merged, spans)):
            out.append(_without(text, [_whole_characters(text, s) for s in found]).decode("utf-8", "replace"))
        return pd.Series(out, dtype=object)

    shortened = find_repeats(docs, id_col, text_col, length).filter("spans IS NOT NULL").dropDuplicates(["row"])
    row, left = free_name(docs, "_row"), free_name(docs, "_rest")
    shortened = shortened.select(F.col("row").alias(row), rest("packed", "spans").alias(left))
    joined = docs.withColumn(row, row_key(id_col, text_col)).join(shortened, row, "left")
    return joined.withColumn(text_col, F.coalesce(left, text_col)).select(*docs.columns)


def remove_repeats_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` with repeated passages cut out of the texts and the lengths brought up to date.

    Every row stays, even if nothing is left of its text. Null texts stay null. Rows that share an
    id don't repeat each other, and rows without one count as the last document.
    """
    return remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))
