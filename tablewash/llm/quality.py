"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad from features of its own and of its neighbours, and
neighbouring labels influence each other. The forward-backward algorithm gives each line's
probability of being good; their length-weighted mean, calibrated, is the document's score.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.llm.common import bounded_sample, free_name, is_held_out
from tablewash.sources import read_table

MAX_TRAINING_DOCS = 6_000
GOOD_FROM = 0.3

# Classes of UTF-8 bytes whose shares describe a line; every other byte is "other".
_BYTE_CLASSES = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b".,;:'\"()-?", b"!", bytes(range(128, 256)))
_CLASS_OF = np.full(256, len(_BYTE_CLASSES), np.int64)
for _number, _members in enumerate(_BYTE_CLASSES):
    _CLASS_OF[list(_members)] = _number
_CLASSES = len(_BYTE_CLASSES) + 1
_SLAB = 1 << 20
_BATCH_CHARS = 4_000_000


def _class_counts(data: np.ndarray) -> np.ndarray:
    """Bytes of each class in each line, worked out in slabs so that memory stays bounded."""
    counts = np.zeros((int((data == 10).sum()) + 1) * _CLASSES)
    line = 0
    for at in range(0, len(data), _SLAB):
        part = data[at : at + _SLAB]
        newline = part == 10
        text = ~newline
        key = (np.cumsum(newline)[text]) * _CLASSES + _CLASS_OF[part[text]]
        found = np.bincount(key)
        counts[line * _CLASSES : line * _CLASSES + len(found)] += found
        line += int(newline.sum())
    return counts.reshape(-1, _CLASSES)


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line of the texts, lines per text, and each line's bytes.

    A text has at least one line, if an empty one. The neighbours' features stand beside each
    line's own; outside the text they are zero.
    """
    joined = "\n".join(texts)
    counts = _class_counts(np.frombuffer(joined.encode("utf-8", "replace"), np.uint8))
    lines = np.array([t.count("\n") + 1 for t in texts])
    size = counts.sum(axis=1)
    repeated = []
    for text in texts:
        seen: set[str] = set()
        for line in text.split("\n"):
            repeated.append(line in seen)
            seen.add(line)
    words = counts[:, 3] + 1
    own = np.column_stack([counts / np.maximum(size, 1)[:, None], np.log1p(size) / 8, size / words / 10, np.array(repeated, float)])
    last = np.cumsum(lines) - 1
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[last - lines + 1] = 0
    after[last] = 0
    return np.column_stack([own, before, after, np.ones(len(own))]), lines, size


class LineChain:
    """Log-odds form of a two-label chain: one pass over line positions serves all documents."""

    def __init__(self, lines: np.ndarray):
        self.starts = np.cumsum(lines) - lines
        self.order = np.argsort(-lines, kind="stable")
        self.lengths = lines[self.order]
        self.linked = np.ones(int(lines.sum()), bool)
        self.linked[self.starts + lines - 1] = False

    def _rows(self, position: int) -> np.ndarray:
        """The lines at one position, of the texts that have so many."""
        active = np.searchsorted(-self.lengths, -position, side="left")
        return self.starts[self.order[:active]] + position

    def messages(self, emission: np.ndarray, link: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward log-odds (with the line's own emission) and backward log-odds of "good"."""
        forward, backward = emission.copy(), np.zeros_like(emission)
        deepest = int(self.lengths[0]) if len(self.lengths) else 0
        for position in range(1, deepest):
            rows = self._rows(position)
            m = forward[rows - 1]
            forward[rows] += np.logaddexp(link[1, 1] + m, link[0, 1]) - np.logaddexp(link[1, 0] + m, link[0, 0])
        for position in range(deepest - 1, 0, -1):
            rows = self._rows(position)
            m = emission[rows] + backward[rows]
            backward[rows - 1] = np.logaddexp(link[1, 1] + m, link[1, 0]) - np.logaddexp(link[0, 1] + m, link[0, 0])
        return forward, backward


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _text_log_odds(good: np.ndarray, lines: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Log-odds of each text's mean line probability, weighted by line length."""
    starts = np.cumsum(lines) - lines
    weight = size + 1
    mean = np.add.reduceat(good * weight, starts) / np.add.reduceat(weight, starts)
    mean = np.clip(mean, 1e-6, 1 - 1e-6)
    return np.log(mean / (1 - mean))


def fit_line_chain(texts: list[str], labels: np.ndarray, steps: int = 200, rate: float = 0.1, penalty: float = 1e-3) -> dict:
    """Fits the chain by maximum likelihood, each line bearing its document's label.

    Then calibrates the aggregated score with a logistic curve. Without texts of both labels
    the model gives every text the same score.
    """
    if len(set(labels.tolist())) < 2:
        share = float(labels.mean()) if len(labels) else 0.5
        return {"constant": share}
    x, lines, size = line_features(texts)
    chain, y = LineChain(lines), np.repeat(labels.astype(float), lines)
    centre, spread = x.mean(axis=0), x.std(axis=0) + 1e-6
    centre[-1], spread[-1] = 0, 1
    x = (x - centre) / spread
    after = np.flatnonzero(chain.linked)
    seen = np.array([[np.sum((y[after] == a) & (y[after + 1] == b)) for b in (0, 1)] for a in (0, 1)], float)
    params, mean, square = np.zeros(x.shape[1] + 4), 0.0, 0.0
    for step in range(1, steps + 1):
        weights, link = params[:-4], params[-4:].reshape(2, 2)
        emission = x @ weights
        forward, backward = chain.messages(emission, link)
        right = emission[after + 1] + backward[after + 1]
        pair = np.stack([link[a, b] + a * forward[after] + b * right for a in (0, 1) for b in (0, 1)])
        pair = np.exp(pair - pair.max(axis=0)) if len(after) else pair
        expected = (pair / pair.sum(axis=0)).sum(axis=1)
        slope = np.concatenate([x.T @ (_sigmoid(forward + backward) - y), expected - seen.ravel()]) / len(y) + penalty * params
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        params = params - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    weights, link = params[:-4], params[-4:].reshape(2, 2)
    forward, backward = chain.messages(x @ weights, link)
    odds = _text_log_odds(_sigmoid(forward + backward), lines, size)
    slope, shift = 1.0, 0.0
    for _ in range(50):  # Newton's method on two parameters
        p = _sigmoid(slope * odds + shift)
        w = p * (1 - p) + 1e-9
        gradient = np.array([np.sum((p - labels) * odds) + 1e-2 * (slope - 1), np.sum(p - labels)])
        hessian = np.array([[np.sum(w * odds**2) + 1e-2, np.sum(w * odds)], [np.sum(w * odds), np.sum(w) + 1e-6]])
        slope, shift = np.array([slope, shift]) - np.clip(np.linalg.solve(hessian, gradient), -1, 1)
    raw = weights / spread
    raw[-1] -= np.sum(weights * centre / spread)
    return {"weights": raw.tolist(), "link": link.tolist(), "slope": float(slope), "shift": float(shift)}


def score_texts(texts: list[str], model: dict) -> np.ndarray:
    """Scores from 0 to 1 of whole texts under a fitted chain."""
    if "constant" in model:
        return np.full(len(texts), model["constant"])
    x, lines, size = line_features(texts)
    forward, backward = LineChain(lines).messages(x @ np.array(model["weights"]), np.array(model["link"]))
    odds = _text_log_odds(_sigmoid(forward + backward), lines, size)
    return _sigmoid(model["slope"] * odds + model["shift"])


def _in_parts(texts: list[str]) -> Iterator[list[str]]:
    part, chars = [], 0
    for text in texts:
        part.append(text)
        chars += len(text)
        if chars >= _BATCH_CHARS:
            yield part
            part, chars = [], 0
    if part:
        yield part


def train_quality_model(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", max_docs: int = MAX_TRAINING_DOCS
) -> dict:
    """A chain fitted in one task on a bounded sample of about ``max_docs`` labelled documents.

    Labels other than 0 and 1 are left out; of several labels of one id, the highest counts.
    """
    known = labels.filter(F.col(label_col).isin(0, 1)).groupBy(id_col).agg(F.max(label_col).alias("_label"))
    chosen = bounded_sample(known, id_col, max_docs)
    # The sample's ids and labels are bounded by max_docs.
    sample = docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("_text")).join(F.broadcast(chosen), id_col)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({id_col: [], "_text": [], "_label": []}), *batches]).sort_values([id_col, "_text"])
        yield pd.DataFrame({"model": [json.dumps(fit_line_chain(rows["_text"].tolist(), rows["_label"].to_numpy(float)))]})

    row = sample.repartition(1).mapInPandas(fit, "model string").first()
    # Spark runs no task for a table that it knows to be empty.
    return json.loads(row["model"]) if row else fit_line_chain([], np.zeros(0))


def score_quality(docs: DataFrame, model: dict, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with a quality score from 0 to 1 for each whole text; a null text counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([score_texts(part, model) for part in _in_parts(texts.tolist())] or [np.zeros(0)]))

    return docs.withColumn(score_col, score(F.coalesce(F.col(text_col), F.lit(""))))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out("doc_id"))
    scored = score_quality(docs, train_quality_model(docs, labels))
    return scored.select(
        "doc_id", is_held_out("doc_id").alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` without those whose quality score is under the bar; columns stay as they are.

    A null text counts as empty. Each row is judged by its own text, so repeated rows go or stay
    together. Ids only serve to find the labels to learn from.
    """
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out("doc_id"))
    scored = score_quality(docs, train_quality_model(docs, labels), score_col=(score := free_name(docs, "_quality")))
    return scored.filter(F.col(score) >= GOOD_FROM).select(*docs.columns)
