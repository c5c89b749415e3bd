"""String and array jobs over table columns.

Every operator is one ``withColumns`` projection of built-in expressions, so Catalyst fuses
consecutive steps into a single pass and no data moves between tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablewash.functions.text import (
    WHITESPACE_CLASS,
    canonical_set,
    col_of,
    fold_ascii,
    split_trimmed,
    strip_ws,
    title_case_ascii,
)


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def lowercase_strings(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Lowercase every text column (or the given ones); nulls stay null."""
    targets = string_columns(df) if cols is None else list(cols)
    return df.withColumns({c: F.lower(F.col(c)) for c in targets}) if targets else df


def split_to_set(df: DataFrame, cols: Sequence[str], delimiters: str = ",&") -> DataFrame:
    """Turn multi-valued text cells into sorted sets of distinct stripped elements."""
    return df.withColumns({c: canonical_set(c, delimiters) for c in cols})


def set_to_string(df: DataFrame, cols: Sequence[str], sep: str = ", ") -> DataFrame:
    """Serialise set columns as text, elements in code-point order."""
    return df.withColumns({c: F.array_join(F.sort_array(F.col(c)), sep) for c in cols})


def canonical_string(c, delimiters: str = ",&", sep: str = ", "):
    """The canonical set of a multi-valued cell, serialised; equal sets give equal text."""
    return F.array_join(canonical_set(c, delimiters), sep)


def normalize_names(df: DataFrame, col: str, stop_terms: Sequence[str], out: str | None = None) -> DataFrame:
    """Reduce entity names to a comparable form.

    Lowercase and strip; delete stop words (whole words, where a word is a maximal run of
    letters, digits and ``_``); then delete every other character except letters, digits,
    ``_`` and white space; collapse white space to single spaces and strip. Words go before
    punctuation, so ``Co-Op Films`` gives ``op``. The result may be empty.
    """
    return df.withColumn(out or col, normalize_name_expr(col, stop_terms))


_WORD = r"[\p{L}\p{N}_]"


def normalize_name_expr(col, stop_terms: Sequence[str]):
    text = strip_ws(F.lower(col_of(col)))
    terms = [t for t in stop_terms if t]
    if terms:
        alternatives = "|".join(r"\Q" + t + r"\E" for t in terms)
        text = F.regexp_replace(text, f"(?<!{_WORD})(?:{alternatives})(?!{_WORD})", "")
    text = F.regexp_replace(text, rf"[^\p{{L}}\p{{N}}_{WHITESPACE_CLASS[1:-1]}]", "")
    text = F.regexp_replace(text, f"{WHITESPACE_CLASS}+", " ")
    return strip_ws(text)


def split_to_list(df: DataFrame, col: str, out: str, sep: str = ",") -> DataFrame:
    """Split a cell into an ordered list of stripped elements; repeats and empties stay."""
    return df.withColumn(out, split_trimmed(col, sep))


def fold_to_ascii(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fold accented Latin letters to ASCII in string or array-of-string columns."""
    types = dict(df.dtypes)
    out = {}
    for c in cols:
        if types[c].startswith("array"):
            out[c] = F.transform(F.col(c), fold_ascii)
        else:
            out[c] = fold_ascii(c)
    return df.withColumns(out)


def title_case(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Capitalise every run of ASCII letters in string or array-of-string columns."""
    types = dict(df.dtypes)
    out = {}
    for c in cols:
        if types[c].startswith("array"):
            out[c] = F.transform(F.col(c), title_case_ascii)
        else:
            out[c] = title_case_ascii(c)
    return df.withColumns(out)


def explode_values(df: DataFrame, col: str, out: str, position: str | None = None, keep_empty: bool = False) -> DataFrame:
    """One row per element of an array column, optionally with its 1-based position.

    With ``keep_empty`` a null or empty array still gives one row with null element.
    """
    others = [c for c in df.columns if c != col]
    if position is None:
        gen = F.explode_outer(col) if keep_empty else F.explode(col)
        return df.select(*others, gen.alias(out))
    gen = F.posexplode_outer(col) if keep_empty else F.posexplode(col)
    exploded = df.select(*others, gen.alias("_pos", out))
    return exploded.withColumn(position, (F.col("_pos") + 1).cast("int")).drop("_pos")
