"""Projections, filters, ordered deduplication and limits."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove columns; names that are absent are ignored."""
    return df.drop(*cols)


def select_by_type(df: DataFrame, types: Sequence[type[DataType]], keep: Sequence[str] = ()) -> DataFrame:
    """Project the ``keep`` columns and every column whose type is one of ``types``.

    Only the schema is inspected, so the scan reads just the selected columns.
    """
    chosen = [f.name for f in df.schema.fields if f.name in keep or isinstance(f.dataType, tuple(types))]
    return df.select(*chosen)


def require_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``cols``; empty or blank text is kept."""
    return df.na.drop(how="any", subset=list(cols))


def exclude_value(df: DataFrame, col: str, value) -> DataFrame:
    """Drop rows whose whole cell equals ``value``; nulls are kept."""
    return df.filter(~F.col(col).eqNullSafe(F.lit(value)))


def filter_where(df: DataFrame, *conditions: Column | str) -> DataFrame:
    """Keep rows satisfying every condition (Columns or Spark SQL predicate strings)."""
    out = df
    for cond in conditions:
        out = out.filter(F.expr(cond) if isinstance(cond, str) else cond)
    return out


def filter_above(df: DataFrame, col: Column | str, bound) -> DataFrame:
    """Keep rows where ``col`` is strictly greater than ``bound``; nulls are dropped."""
    c = F.col(col) if isinstance(col, str) else col
    return df.filter(c > F.lit(bound))


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """Keep the first row of each key in ``order_by`` order; null equals null in a key.

    ``row_number() = 1`` over a window partitioned by the key: Spark plans it with a
    ``WindowGroupLimit`` on both sides of the shuffle, so map tasks already keep only one
    row per key and a key that holds a third of all rows sends one row per task, not all of
    them. ``dropDuplicates`` would keep an arbitrary row instead of the first.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def top_k(df: DataFrame, by: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``by`` order (a full tie-break makes the result unique).

    ``orderBy(...).limit(k)`` is planned as ``TakeOrderedAndProject``: each task keeps its
    own best ``k`` and only those reach the final merge.
    """
    return df.orderBy(*by).limit(k)


def first_rows(df: DataFrame, n: int, order_by: Sequence[Column | str]) -> DataFrame:
    """The first ``n`` rows in input order, given by an explicit order key."""
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    return df.orderBy(*order).limit(n)
