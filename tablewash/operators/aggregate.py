"""Summaries: counts, shares, medians, means and histograms.

All are hash aggregates with a partial step on the map side, so only one buffer per key
and task is shuffled; skewed keys are combined before they move. Where a statistic of the
whole column is needed (a total, a range), it is a one-row aggregate broadcast to the tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.functions.text import col_of, nan_to_null
from tablewash.operators.profile import exact_quantiles
from tablewash.session import materialize

# Groups of up to so many rows may have all their distinct values in one task.
LARGE_GROUP = 1_000_000


def value_counts(df: DataFrame, col: Column | str, name: str, count_name: str = "movie_count") -> DataFrame:
    """Number of rows per distinct non-null value of ``col``."""
    return (
        df.select(col_of(col).alias(name))
        .filter(F.col(name).isNotNull())
        .groupBy(name)
        .agg(F.count(F.lit(1)).alias(count_name))
    )


def value_shares(df: DataFrame, col: str, count_name: str = "movie_count", digits: int = 1) -> DataFrame:
    """Count and percentage of rows per non-null value, rounded half-to-even."""
    counts = value_counts(df, col, col, count_name)
    total = counts.agg(F.sum(count_name).alias("_total"))
    return (
        counts.crossJoin(F.broadcast(total))
        .withColumn("percent", F.bround(F.col(count_name) * F.lit(100.0) / F.col("_total"), digits))
        .drop("_total")
    )


def group_median(df: DataFrame, by: Sequence[str], col: str, out: str, approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """Median of ``col`` per non-null key; NaN and null are ignored.

    Exact medians interpolate between the two middle values (see ``exact_medians``); ``approx``
    switches to a quantile sketch, which needs no second look at large groups.
    """
    keyed = df.filter(F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in by))) if by else df
    if approx:
        return keyed.groupBy(*by).agg(F.percentile_approx(nan_to_null(col), 0.5, accuracy).cast("double").alias(out))
    return exact_medians(keyed, by, [col], [out])


def exact_medians(df: DataFrame, by: Sequence[str], cols: Sequence[str], outs: Sequence[str]) -> DataFrame:
    """``*by, *outs``: the exact median of each column per group; NaN and null are ignored.

    Spark's median keeps a count for every distinct value of a group in one task. Groups of over
    ``LARGE_GROUP`` rows therefore get theirs from ``exact_quantiles``, which holds only the values
    near the middle. A null key is a group of its own, as in ``groupBy``, and is never divided.
    """
    medians = [F.median(nan_to_null(c)).cast("double").alias(o) for c, o in zip(cols, outs)]
    large = df.groupBy(*by).count().filter(F.col("count") > LARGE_GROUP).dropna(subset=list(by)).select(*by) if by else None
    if large is None or not large.limit(1).count():
        return df.groupBy(*by).agg(*medians)
    large = materialize(large)
    small = df.join(large, on=[df[k].eqNullSafe(large[k]) for k in by], how="left_anti").groupBy(*by).agg(*medians)
    middle = exact_quantiles(df.join(large, list(by), "left_semi"), cols, [0.5], by=by)
    found = [F.max(F.when(F.col("column_name") == c, F.col("quantiles")[0])).alias(o) for c, o in zip(cols, outs)]
    # A group without any value has no quantile, but still a row.
    return small.unionByName(large.join(middle, list(by), "left").groupBy(*by).agg(*found))


def group_mean(df: DataFrame, by: Sequence[str], cols: Sequence[str], outs: Sequence[str]) -> DataFrame:
    """Arithmetic mean of each column per non-null key, in one aggregate."""
    keyed = df.filter(F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in by)))
    return keyed.groupBy(*by).agg(*[F.avg(nan_to_null(c)).alias(o) for c, o in zip(cols, outs)])


def histogram(spark: SparkSession, df: DataFrame, col: str, bins: int = 20, count_name: str = "movie_count") -> DataFrame:
    """Equal-width bin counts from the minimum to the maximum of ``col``.

    Bin ``i`` (1-based) starts at ``lo + (i-1)*w``; a value falls in the largest bin whose
    start is at or below it, so bins are half-open except the last, which holds the
    maximum. A constant column is widened by 0.5 each way. Every bin is reported; a column
    with no values has no bins.

    The bin of a value is estimated by division and corrected by comparing with the same
    edge expressions that are reported, so floating-point rounding can never put a value
    on the wrong side of a reported edge.
    """
    values = df.select(nan_to_null(col).alias("v")).filter(F.col("v").isNotNull())
    bounds = values.agg(F.min("v").alias("_lo0"), F.max("v").alias("_hi0")).select(
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"),
    ).select("_lo", "_hi", ((F.col("_hi") - F.col("_lo")) / F.lit(float(bins))).alias("_w"))

    def start(i: Column) -> Column:
        return F.col("_lo") + (i - F.lit(1)).cast("double") * F.col("_w")

    guess = F.least(F.lit(bins), F.greatest(F.lit(1), (F.floor((F.col("v") - F.col("_lo")) / F.col("_w")) + 1).cast("int")))
    corrected = (
        F.when(start(guess) > F.col("v"), guess - 1)
        .when((guess < bins) & (start(guess + 1) <= F.col("v")), guess + 1)
        .otherwise(guess)
    )
    binned = values.crossJoin(F.broadcast(bounds)).select(corrected.alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias(count_name))
    frame = (
        spark.range(1, bins + 1)
        .select(F.col("id").cast("int").alias("bin"))
        .crossJoin(F.broadcast(bounds.filter(F.col("_lo").isNotNull())))
        .select("bin", start(F.col("bin")).alias("bin_start"), (F.col("_lo") + F.col("bin").cast("double") * F.col("_w")).alias("bin_end"))
    )
    return (
        frame.join(F.broadcast(counts), on="bin", how="left")
        .select("bin", "bin_start", "bin_end", F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name))
    )


def integer_histogram(df: DataFrame, col: Column | str, count_name: str = "movie_count", merge_last: bool = True) -> DataFrame:
    """Unit-width bin counts of an integer column, every bin from the minimum on.

    With ``merge_last`` (the default) the bin edges stop at the maximum, so the last bin
    holds both the largest and the second-largest value; a constant column gives one bin.
    The counts per value are aggregated first; the bins are at most the value range.
    """
    per_value = (
        df.select(col_of(col).cast("int").alias("v"))
        .filter(F.col("v").isNotNull())
        .groupBy("v")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    bounds = per_value.agg(F.min("v").alias("_lo"), F.max("v").alias("_hi"))
    last = F.greatest(F.col("_lo"), F.col("_hi") - 1) if merge_last else F.col("_hi")
    placed = per_value.crossJoin(F.broadcast(bounds)).select(F.least(F.col("v"), last).alias("bin_start"), "n")
    counts = placed.groupBy("bin_start").agg(F.sum("n").alias("_n"))
    frame = bounds.select(F.explode(F.sequence(F.col("_lo"), last)).alias("bin_start"))
    return frame.join(counts, on="bin_start", how="left").select(
        "bin_start", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias(count_name)
    )


def count_matching(df: DataFrame, condition: Column, total_name: str, match_name: str) -> DataFrame:
    """Row total beside the number of rows satisfying ``condition`` (null never matches)."""
    return df.agg(
        F.count(F.lit(1)).alias(total_name),
        F.count_if(F.coalesce(condition, F.lit(False))).alias(match_name),
    )
