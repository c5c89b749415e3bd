"""Types, dates and imputation of missing values."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewash.functions.text import nan_to_null, parse_ymd_date
from tablewash.operators.aggregate import exact_medians


def fill_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace nulls (and NaN in double columns) with a constant per column."""
    types = dict(df.dtypes)
    out = {}
    for name, value in values.items():
        c = F.col(name)
        if types.get(name) in ("double", "float"):
            c = nan_to_null(c)
        out[name] = F.coalesce(c, F.lit(value))
    return df.withColumns(out)


def prepare_categories(df: DataFrame, cols: Sequence[str], fill: str = "nr") -> DataFrame:
    """Lowercase category columns and fill their nulls; white space is kept."""
    return df.withColumns({c: F.coalesce(F.lower(F.col(c)), F.lit(fill)) for c in cols})


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types; NaN and text that doesn't parse become null."""
    out = {}
    for name, type_name in types.items():
        c = F.col(name).try_cast(type_name)
        if type_name in ("double", "float"):
            c = nan_to_null(c)
        out[name] = c
    return df.withColumns(out)


def parse_dates(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Parse ``yyyy-M-d`` text columns to dates; bad text and impossible days become null."""
    return df.withColumns({c: parse_ymd_date(c) for c in cols})


def fill_dates(df: DataFrame, cols: Sequence[str], sentinel: str = "1900-01-01") -> DataFrame:
    """Parse the columns like ``parse_dates`` and replace every null with a sentinel date."""
    day = F.lit(dt.date.fromisoformat(sentinel))
    return df.withColumns({c: F.coalesce(parse_ymd_date(c), day) for c in cols})


def extract_year(df: DataFrame, col: str, out: str) -> DataFrame:
    """Add the calendar year of a date column (or of ``yyyy-M-d`` text) as ``out``."""
    types = dict(df.dtypes)
    source = F.col(col) if types.get(col) == "date" else parse_ymd_date(col)
    return df.withColumn(out, F.year(source))


def impute_row_mean(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill a null with the mean of the row's other present values among ``cols``.

    One projection: the sum and count of present values are shared subexpressions, so
    nothing is shuffled and every column is filled from the values before filling.
    """
    vals = [nan_to_null(c) for c in cols]
    present = sum((F.when(v.isNotNull(), 1).otherwise(0) for v in vals), F.lit(0))
    total = sum((F.coalesce(v, F.lit(0.0)) for v in vals), F.lit(0.0))
    mean = F.when(present > 0, total / present)
    return df.withColumns({c: F.coalesce(v, mean) for c, v in zip(cols, vals)})


def impute_group_median(df: DataFrame, cols: Sequence[str], by: Column | str, key_name: str = "_group") -> DataFrame:
    """Fill a null with the exact median of its column within its group.

    The medians are one aggregate with a partial step on the map side, and of large groups only
    the values near the middle meet in one task (``aggregate.exact_medians``). The result is
    joined back on the group key; adaptive execution turns that join into a broadcast when the
    per-group table is small and splits a skewed group otherwise. A window function would put
    each group, however large, into one task.
    """
    key = F.col(by) if isinstance(by, str) else by
    keyed = df.withColumn(key_name, key).withColumns({c: nan_to_null(c) for c in cols})
    medians = exact_medians(keyed, [key_name], cols, [f"_median_{c}" for c in cols])
    joined = keyed.join(medians, on=key_name, how="left")
    filled = joined.withColumns({c: F.coalesce(F.col(c), F.col(f"_median_{c}")) for c in cols})
    return filled.drop(key_name, *[f"_median_{c}" for c in cols])


def impute_global_mean(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill what is still null with the mean of the whole column.

    The means are a one-row aggregate, broadcast to every task: its size is one row
    whatever the size of the table.
    """
    clean = df.withColumns({c: nan_to_null(c) for c in cols})
    means = clean.agg(*[F.avg(c).alias(f"_mean_{c}") for c in cols])
    joined = clean.crossJoin(F.broadcast(means))
    filled = joined.withColumns({c: F.coalesce(F.col(c), F.col(f"_mean_{c}")) for c in cols})
    return filled.drop(*[f"_mean_{c}" for c in cols])


def impute_cascade(df: DataFrame, cols: Sequence[str], group: Column | str) -> DataFrame:
    """Row mean, then group median, then column mean - each stage sees the one before."""
    staged = impute_row_mean(df, cols)
    staged = impute_group_median(staged, cols, group)
    return impute_global_mean(staged, cols)


def count_values(df: DataFrame, cols: Sequence[str], group: str) -> DataFrame:
    """``group, column_name, value, rows``: how often each group has each value of each column.

    A null ``value`` counts the missing ones. Such counts can be stored and added up: those of two
    tables together are those of their union.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), nan_to_null(F.col(c).cast("double")).alias("value")) for c in cols])
    return df.select(group, F.inline(cells)).groupBy(group, "column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def impute_from_counts(df: DataFrame, cols: Sequence[str], group: str, counts: DataFrame) -> DataFrame:
    """Fill a null with the exact median of its group, then with the mean of its column.

    Both come from ``counts`` (see ``count_values``), which must include the rows of ``df`` and may
    hold others, such as those of a table that ``df`` is to be appended to. The mean counts the
    medians that stand for missing values. One row per group is joined to ``df``.
    """
    of = {c: F.col("column_name") == c for c in cols}
    known = F.when(F.col("value").isNotNull(), F.col("rows")).otherwise(0)
    groups = counts.groupBy(group).agg(*[
        stat.alias(f"_{name}_{c}")
        for c in cols
        for name, stat in (
            ("median", F.percentile(F.when(of[c], F.col("value")), F.lit(0.5), F.when(of[c], known).otherwise(0))),
            ("sum", F.sum(F.when(of[c], F.col("value") * F.col("rows")))),
            ("known", F.sum(F.when(of[c], known))),
            ("rows", F.sum(F.when(of[c], F.col("rows")))),
        )
    ])
    # A group with any value has a median, which then stands for each of its missing ones.
    means = groups.agg(*[
        F.try_divide(
            F.sum(F.col(f"_sum_{c}") + (F.col(f"_rows_{c}") - F.col(f"_known_{c}")) * F.col(f"_median_{c}")),
            F.sum(F.when(F.col(f"_known_{c}") > 0, F.col(f"_rows_{c}"))),
        ).alias(f"_mean_{c}")
        for c in cols
    ])
    medians = groups.select(F.col(group).alias("_group"), *[f"_median_{c}" for c in cols])
    filled = df.join(medians, F.col(group).eqNullSafe(F.col("_group")), "left").crossJoin(F.broadcast(means))
    filled = filled.withColumns({c: F.coalesce(F.col(c), F.col(f"_median_{c}"), F.col(f"_mean_{c}")) for c in cols})
    return filled.select(*df.columns)


def imputation_errors(df: DataFrame, cols: Sequence[str], group: str) -> DataFrame:
    """``column_name, way, filled, mean_abs_error``: how far each way of filling misses known values.

    Each present value is treated as if it alone were missing. ``row`` fills it with the mean of the
    row's other values, ``group`` with the median and ``mean`` with the mean of its column's other
    values, in the group and overall. ``filled`` counts the values that a way could fill.

    Equal values of a group have the same error, so the last two are worked out once for each
    distinct value, from counts.
    """

    def errors(way: str, frame: DataFrame, fills: dict[str, tuple[Column, Column, Column]]) -> DataFrame:
        # One row: the sums over all values that could be filled.
        sums = []
        for c, (value, fill, rows) in fills.items():
            sums += [F.coalesce(F.sum(F.when(fill.isNotNull() & value.isNotNull(), rows)), F.lit(0)), F.sum(F.abs(fill - value) * rows)]
        totals = frame.agg(*[s.alias(f"_{i}") for i, s in enumerate(sums)])
        return totals.select(F.inline(F.array(*[
            F.struct(
                F.lit(c).alias("column_name"), F.lit(way).alias("way"), F.col(f"_{2 * i}").cast("bigint").alias("filled"),
                F.try_divide(f"_{2 * i + 1}", f"_{2 * i}").alias("mean_abs_error"),
            )
            for i, c in enumerate(fills)
        ])))

    values = {c: nan_to_null(F.col(c).cast("double")) for c in cols}
    by_row = {}
    for c, value in values.items():
        others = F.array_compact(F.array(*[v for name, v in values.items() if name != c]))
        mean = F.try_divide(F.aggregate(others, F.lit(0.0), lambda a, b: a + b), F.size(others))
        by_row[c] = (value, mean, F.lit(1))

    known = count_values(df, cols, group).filter("value IS NOT NULL")
    same = Window.partitionBy(group, "column_name")
    known = known.withColumn("_up_to", F.sum("rows").over(same.orderBy("value"))).withColumn("_n", F.sum("rows").over(same))
    # The middle of the others lies at most two places from the middle of all.
    low = F.expr("(_n - 2) div 2")
    for i in range(3):
        known = known.withColumn(f"_at{i}", F.min(F.when(F.col("_up_to") > low + i, F.col("value"))).over(same))
    before = F.col("_up_to") - F.col("rows")
    other = lambda i: F.when(low + i < before, F.col(f"_at{i}")).otherwise(F.col(f"_at{i + 1}"))
    upper = F.when(F.col("_n") % 2 == 0, other(0)).otherwise(other(1))
    known = known.withColumn("_median", F.when(F.col("_n") > 1, (other(0) + upper) / 2))
    totals = known.groupBy("column_name").agg(F.sum(F.col("value") * F.col("rows")).alias("_sum"), F.sum("rows").alias("_all"))
    # One row for each column.
    known = known.join(F.broadcast(totals), "column_name")
    mean = F.try_divide(F.col("_sum") - F.col("value"), F.col("_all") - 1)
    of = lambda c, fill: (F.col("value"), F.when(F.col("column_name") == c, fill), F.col("rows"))
    return (
        errors("row", df, by_row)
        .unionByName(errors("group", known, {c: of(c, F.col("_median")) for c in cols}))
        .unionByName(errors("mean", known, {c: of(c, mean) for c in cols}))
    )
