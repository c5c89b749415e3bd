"""String similarity scorers, vectorised over Arrow batches.

Two scores are used by the matching operators:

* ``indel_ratio`` - ``200 * LCS(a, b) / (len(a) + len(b))``, the normalised insert/delete
  similarity, where LCS is the longest common subsequence in code points; two empty strings
  score 100. ``token_sort`` applies it to the whitespace tokens of each side, sorted.
* ``weighted_ratio`` - the best of several ratio variants (plain, token-sorted, token-set,
  partial-window and partial-token), weighted by how different the lengths are. It is the
  usual default scorer for matching free text against a short vocabulary.

LCS uses the bit-parallel recurrence of Crochemore et al. (2001) / Hyyrö (2004): one machine
word operation per character of one string, with Python integers as unbounded bit vectors.

Spark has no LCS kernel, so these are the only Python in the matching operators. They are
built by factory functions returning closures that import nothing but the standard library
and pandas, so executors need no copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType


# Ship this module's functions to Python workers by value, so executors need no installed
# copy of the package to run the scorers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence, bit-parallel over ``b``."""
    if len(a) < len(b):
        a, b = b, a
    if not b:
        return 0
    masks: dict[str, int] = {}
    bit = 1
    for ch in b:
        masks[ch] = masks.get(ch, 0) | bit
        bit <<= 1
    full = bit - 1
    v = full
    for ch in a:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(b) - v.bit_count()


def _indel_ratio(a: str, b: str) -> float:
    total = len(a) + len(b)
    if total == 0:
        return 100.0
    return 200.0 * _lcs_length(a, b) / total


def _partial_ratio(a: str, b: str) -> float:
    """Best ratio of the shorter string against equal-length windows of the longer one.

    Windows slide over the whole longer string and are also cut short at either end, so a
    shorter string overhanging the start or the end is scored too.
    """
    if len(a) > len(b):
        a, b = b, a
    m, n = len(a), len(b)
    if m == 0:
        return 100.0 if n == 0 else 0.0
    best = 0.0
    for k in range(1, m):
        best = max(best, _indel_ratio(a, b[:k]), _indel_ratio(a, b[n - k:]))
    for i in range(0, n - m + 1):
        best = max(best, _indel_ratio(a, b[i:i + m]))
        if best == 100.0:
            break
    return best


def _token_sort_ratio(a: str, b: str) -> float:
    return _indel_ratio(" ".join(sorted(a.split())), " ".join(sorted(b.split())))


def _token_set_ratio(a: str, b: str) -> float:
    ta, tb = set(a.split()), set(b.split())
    if not ta or not tb:
        return 0.0
    inter = sorted(ta & tb)
    only_a = sorted(ta - tb)
    only_b = sorted(tb - ta)
    if inter and (not only_a or not only_b):
        return 100.0
    si = " ".join(inter)
    sa = " ".join(inter + only_a)
    sb = " ".join(inter + only_b)
    best = _indel_ratio(sa, sb)
    if si:
        best = max(best, _indel_ratio(si, sa), _indel_ratio(si, sb))
    return best


def _partial_token_ratio(a: str, b: str) -> float:
    ta, tb = a.split(), b.split()
    sa, sb = set(ta), set(tb)
    if not sa or not sb:
        return 0.0
    if sa & sb:
        return 100.0
    best = _partial_ratio(" ".join(sorted(ta)), " ".join(sorted(tb)))
    return max(best, _partial_ratio(" ".join(sorted(sa)), " ".join(sorted(sb))))


def _weighted_ratio(a: str, b: str) -> float:
    if not a or not b:
        return 0.0
    shorter, longer = sorted((len(a), len(b)))
    len_ratio = longer / shorter
    best = _indel_ratio(a, b)
    if len_ratio < 1.5:
        return max(best, 0.95 * _token_sort_ratio(a, b), 0.95 * _token_set_ratio(a, b))
    scale = 0.9 if len_ratio < 8.0 else 0.6
    best = max(best, scale * _partial_ratio(a, b))
    return max(best, 0.95 * scale * _partial_token_ratio(a, b))


def lcs_length_udf():
    """``pandas_udf(a string, b string) -> int``: LCS length in code points, null-safe."""
    lcs = _lcs_length

    @F.pandas_udf(IntegerType())
    def lcs_length(a, b):
        import pandas as pd

        out = [None if (x is None or y is None) else lcs(x, y) for x, y in zip(a, b)]
        return pd.Series(out, dtype="Int32")

    # Declared non-deterministic only so that the optimizer keeps the call where it is
    # written (after candidate deduplication) instead of also evaluating it earlier.
    return lcs_length.asNondeterministic()


def best_vocabulary_match_udf(choices: list[str], threshold: float, default: str):
    """``pandas_udf(value string) -> struct<choice, score>``: best weighted-ratio choice.

    ``choices`` is an ordered vocabulary (a bounded configuration list, captured by value);
    the first choice with the highest score wins. A null value, or a best score under
    ``threshold``, gives ``default`` with the best score seen (null for a null value).
    """
    wratio = _weighted_ratio
    vocab = list(choices)

    @F.pandas_udf("choice string, score double")
    def best_match(values):
        import pandas as pd

        picked, scores = [], []
        for v in values:
            if v is None or not isinstance(v, str):
                picked.append(default)
                scores.append(None)
                continue
            best_choice, best_score = None, -1.0
            for choice in vocab:
                s = wratio(v, choice)
                if s > best_score:
                    best_choice, best_score = choice, s
            picked.append(best_choice if best_score >= threshold else default)
            scores.append(best_score)
        return pd.DataFrame({"choice": picked, "score": pd.Series(scores, dtype="float64")})

    return best_match


def best_vocabularies_match_udf(vocabularies: dict[str, list[str]], threshold: float, default: str):
    """``pandas_udf(column string, value string) -> struct<choice, score>`` over several vocabularies.

    Like ``best_vocabulary_match_udf``, with the vocabulary chosen per row by ``column``, so
    several category columns are scored in one pass.
    """
    wratio = _weighted_ratio
    vocabs = {k: list(v) for k, v in vocabularies.items()}

    @F.pandas_udf("choice string, score double")
    def best_match(columns, values):
        import pandas as pd

        picked, scores = [], []
        for column, v in zip(columns, values):
            if v is None or not isinstance(v, str):
                picked.append(default)
                scores.append(None)
                continue
            best_choice, best_score = None, -1.0
            for choice in vocabs.get(column, []):
                s = wratio(v, choice)
                if s > best_score:
                    best_choice, best_score = choice, s
            picked.append(best_choice if best_score >= threshold else default)
            scores.append(best_score if best_choice is not None else None)
        return pd.DataFrame({"choice": picked, "score": pd.Series(scores, dtype="float64")})

    return best_match


# Plain-Python scorers, exported for tests and brute-force checks.
indel_ratio = _indel_ratio
token_sort_ratio = _token_sort_ratio
weighted_ratio = _weighted_ratio
lcs = _lcs_length

__all__ = [
    "best_vocabularies_match_udf",
    "best_vocabulary_match_udf",
    "indel_ratio",
    "lcs",
    "lcs_length_udf",
    "token_sort_ratio",
    "weighted_ratio",
]
