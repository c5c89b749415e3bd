"""Language identification by sparse multinomial logistic regression.

Texts become TF-IDF vectors of hashed character n-grams. The classifier is trained online
with follow-the-regularised-leader, whose L1 part keeps the weights sparse and whose L2 part
keeps them small, and its confidence is then set right by one temperature.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.llm.common import bounded_sample_of_each, is_held_out
from tablewash.sources import read_table

BUCKETS = 1 << 15
LONGEST_GRAM = 3
MAX_TRAINING_DOCS = 4_000
LEAST_OF_EACH = 200
UNKNOWN = "und"
_SLAB = 1 << 20
_MIX = np.uint32(2654435761)


def gram_counts(text: str) -> np.ndarray:
    """Occurrences of the hashed character 1- to 3-grams of a whole text, letter case ignored."""
    counts = np.zeros(BUCKETS)
    text = text.lower()
    for at in range(0, len(text), _SLAB):
        # Each slab but the first repeats the characters that its first grams begin with.
        back = min(at, LONGEST_GRAM - 1)
        chars = np.frombuffer(text[at - back : at + _SLAB].encode("utf-32-le", "surrogatepass"), np.uint32)
        key = np.zeros(len(chars), np.uint32)
        for n in range(LONGEST_GRAM):
            key = (key[1:] if n else key) * _MIX + chars[n:] + np.uint32(n + 1)
            new = key[max(0, back - n) :]
            counts += np.bincount((new * _MIX) >> np.uint32(32 - 15), minlength=BUCKETS)
    return counts


def _vector(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    counts = gram_counts(text)
    at = np.flatnonzero(counts)
    value = np.sqrt(counts[at]) * idf[at]
    length = np.sqrt(np.sum(value**2))
    return at, value / length if length else value


def document_frequencies(docs: DataFrame, text_col: str) -> tuple[np.ndarray, int]:
    """In how many of all texts each hashed n-gram occurs, and the number of texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, texts = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for text in batch[text_col]:
                found += gram_counts(text) > 0
                texts += 1
        at = np.flatnonzero(found)
        yield pd.DataFrame({"gram": np.append(at, -1), "texts": np.append(found[at], texts)})

    counted = docs.filter(F.col(text_col).isNotNull()).select(text_col).mapInPandas(count, "gram int, texts long")
    frequency, total = np.zeros(BUCKETS), 0
    for row in counted.groupBy("gram").agg(F.sum("texts").alias("texts")).collect():  # at most BUCKETS + 1 rows
        if row["gram"] < 0:
            total = row["texts"]
        else:
            frequency[row["gram"]] = row["texts"]
    return frequency, total


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_language_model(
    texts: list[str], langs: list[str], idf: np.ndarray, epochs: int = 3, rate: float = 0.5, l1: float = 0.02, l2: float = 0.01
) -> dict:
    """Trains on nine tenths of the texts and sets the temperature on the rest."""
    classes = sorted(set(langs))
    label = np.array([classes.index(x) for x in langs], int)
    vectors = [_vector(t, idf) for t in texts]
    aside = [i for i in range(len(texts)) if i % 10 == 9]
    learn = [i for i in range(len(texts)) if i % 10 != 9]
    z, n = np.zeros((BUCKETS, len(classes))), np.zeros((BUCKETS, len(classes)))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((1 + np.sqrt(n[at])) / rate + l2)

    for epoch in range(epochs):
        for i in np.random.default_rng(epoch).permutation(learn):
            at, value = vectors[i]
            w = weights(at)
            error = _softmax(value @ w)
            error[label[i]] -= 1
            slope = value[:, None] * error
            z[at] += slope - (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / rate * w
            n[at] += slope**2
    final = weights(slice(None))
    logits = np.array([v @ final[at] for at, v in (vectors[i] for i in (aside or learn))]).reshape(-1, len(classes))
    truth = label[aside or learn]
    loss = lambda t: -np.mean(np.log(_softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12)) if len(truth) else 0.0
    temperature = min(np.geomspace(0.05, 5, 60), key=loss)
    return {"classes": classes, "weights": final, "temperature": float(temperature)}


class LanguageModel:
    """Fitted weights with the corpus's n-gram weights, small enough to send to every task."""

    def __init__(self, classes: list[str], weights: np.ndarray, temperature: float, idf: np.ndarray):
        self.classes = classes
        self._weights = (weights / temperature).astype(np.float32)
        self._idf = idf

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without letters."""
        if not text or not self.classes or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        at, value = _vector(text, self._idf)
        share = _softmax(value @ self._weights[at])
        return self.classes[int(share.argmax())], float(share.max())


def train_language_model(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", max_docs: int = MAX_TRAINING_DOCS
) -> LanguageModel:
    """Learns from the texts of ``docs`` whose language is known.

    N-gram frequencies cover all of them; the classifier itself is fitted in one task on a
    bounded sample of about ``max_docs``, with up to ``LEAST_OF_EACH`` more of each rare language.
    Without such texts every prediction is ``und``.
    """
    known = docs.filter(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    frequency, total = document_frequencies(known, text_col)
    idf = np.log((1 + total) / (1 + frequency)) + 1
    sample = bounded_sample_of_each(known.select(id_col, text_col, lang_col), lang_col, id_col, max_docs, LEAST_OF_EACH)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({id_col: [], text_col: [], lang_col: []}), *batches]).sort_values([id_col, text_col])
        model = fit_language_model(rows[text_col].tolist(), rows[lang_col].tolist(), idf)
        packed = zlib.compress(model.pop("weights").astype(np.float32).tobytes(), 1)
        yield pd.DataFrame({"about": [json.dumps(model)], "weights": [packed]})

    row = sample.repartition(1).mapInPandas(fit, "about string, weights binary").first()
    if row is None:  # Spark runs no task for a table that it knows to be empty
        return LanguageModel([], np.zeros((BUCKETS, 0)), 1.0, idf)
    about = json.loads(row["about"])
    weights = np.frombuffer(zlib.decompress(bytes(row["weights"])), np.float32).reshape(BUCKETS, len(about["classes"]))
    return LanguageModel(about["classes"], weights, about["temperature"], idf)


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct ``language`` of ``lang_pred`` and ``score`` for each whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few megabytes, fixed by BUCKETS

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    return docs.withColumn("language", predict(F.col(text_col)))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from those outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = train_language_model(docs.filter(~is_held_out("doc_id")))
    found = identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", is_held_out("doc_id").alias("held_out"), "language.lang_pred", "language.score")
