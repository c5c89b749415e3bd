"""Profiling: shape, schema, missing values, distinct counts, numeric summaries and audits.

Each profile is a single aggregate pass over the table (one partial aggregate per task, one
tiny final merge); per-column results are turned into rows with ``inline`` afterwards.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from tablewash.functions.text import nan_to_null, parse_ymd_date


def _missing(df: DataFrame, name: str) -> Column:
    """True when the cell is null or, for floating-point columns, NaN."""
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def table_shape(df: DataFrame) -> DataFrame:
    """Row and column count."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).withColumn("column_count", F.lit(len(df.columns)).cast("int"))


def schema_profile(df: DataFrame) -> DataFrame:
    """Per column: 1-based position, name, Spark SQL type name and number of present values."""
    fields = df.schema.fields
    counts = df.agg(*[F.count_if(~_missing(df, f.name)).alias(f"c{i}") for i, f in enumerate(fields)])
    rows = F.array(*[
        F.struct(
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"c{i}").alias("non_null_count"),
        )
        for i, f in enumerate(fields)
    ])
    return counts.select(F.inline(rows))


def null_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Missing cells (null, or NaN in floating-point columns) per column."""
    names = list(cols) if cols is not None else df.columns
    counts = df.agg(*[F.count_if(_missing(df, n)).alias(f"c{i}") for i, n in enumerate(names)])
    rows = F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.col(f"c{i}").alias("null_count")) for i, n in enumerate(names)
    ])
    return counts.select(F.inline(rows))


def total_missing(df: DataFrame) -> Column:
    """Aggregate expression: number of missing cells over all columns of ``df``."""
    return sum((F.count_if(_missing(df, n)) for n in df.columns), F.lit(0)).cast("bigint")


def distinct_count(df: DataFrame, col: str, out: str, approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """Number of distinct non-null values, exact or by HyperLogLog++ within ``rsd``."""
    stat = F.approx_count_distinct(col, rsd) if approx else F.count_distinct(col)
    return df.agg(stat.cast("bigint").alias(out))


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]


QUARTILES = (0.25, 0.5, 0.75)


def exact_quantiles(
    df: DataFrame, cols: Sequence[str], qs: Sequence[float] = QUARTILES, accuracy: int = 10000, by: Sequence[str] = ()
) -> DataFrame:
    """``*by, column_name, quantiles``: exact quantiles per column, interpolated at position ``(n-1)q``.

    With ``by``, those of each group of rows; rows with a null key are left out.

    A sketch first brackets each quantile, with room for its error. Values below the bracket are
    then only counted, so no task holds more than the distinct values within one bracket. Columns
    of up to ``10 * accuracy`` values need no bracket. Nulls and NaN are ignored; a column without
    values has no row.
    """
    keys = [*by, "column_name"]
    values = [F.struct(F.lit(c).alias("column_name"), nan_to_null(F.col(c).cast("double")).alias("v")) for c in cols]
    cells = df.select(*by, F.inline(F.array(*values))).filter("v IS NOT NULL").dropna(subset=keys)
    room = 3.0 / accuracy
    sketched = cells.groupBy(*keys).agg(
        F.count("v").alias("n"),
        F.percentile_approx("v", [max(0.0, q - room) for q in qs], accuracy).alias("lo"),
        F.percentile_approx("v", [min(1.0, q + room) for q in qs], accuracy).alias("hi"),
    )
    large = F.col("n") > 10 * accuracy
    brackets = sketched.select(*keys, "n", F.inline(F.array(*[
        F.struct(F.lit(q).alias("q"), F.when(large, F.col("lo")[i]).alias("lo"), F.when(large, F.col("hi")[i]).alias("hi")) for i, q in enumerate(qs)
    ])))
    # Without groups, one row per column and quantile, whatever the size of the table.
    near = cells.join(brackets if by else F.broadcast(brackets), keys).filter("hi IS NULL OR v <= hi")
    counts = near.groupBy(*keys, "q", "n", F.expr("CASE WHEN lo IS NULL OR v >= lo THEN v END").alias("v")).count()
    up_to = F.sum("count").over(Window.partitionBy(*keys, "q").orderBy(F.col("v").asc_nulls_first()))
    position = (F.col("n") - 1) * F.col("q")
    found = counts.withColumn("_up_to", up_to).groupBy(*keys, "q", "n").agg(
        F.min(F.when(F.col("_up_to") > F.floor(position), F.col("v"))).alias("a"),
        F.min(F.when(F.col("_up_to") > F.ceil(position), F.col("v"))).alias("b"),
    )
    value = F.when(F.col("a") == F.col("b"), F.col("a")).otherwise(F.col("a") + (F.col("b") - F.col("a")) * (position - F.floor(position)))
    ordered = F.sort_array(F.collect_list(F.struct("q", value.alias("value"))))
    return found.groupBy(*keys).agg(ordered["value"].alias("quantiles"))


def numeric_summary(df: DataFrame, cols: Sequence[str], approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per numeric column.

    Values that are null or NaN are ignored. Quartiles are exact (``exact_quantiles``);
    ``approx`` uses Spark's quantile sketch alone, whose answer is an actual value within
    ``1/accuracy`` of the requested rank, and needs no second pass.
    """
    aggs = []
    for i, c in enumerate(cols):
        v = nan_to_null(F.col(c).cast("double"))
        stats = {"count": F.count(v), "mean": F.avg(v), "stddev": F.stddev_samp(v), "min": F.min(v), "max": F.max(v)}
        if approx:
            stats["quantiles"] = F.percentile_approx(v, list(QUARTILES), accuracy)
        aggs.append(F.struct(F.lit(c).alias("column_name"), *[stat.alias(name) for name, stat in stats.items()]).alias(f"c{i}"))
    summary = df.agg(*aggs).select(F.inline(F.array(*[f"c{i}" for i in range(len(cols))])))
    if not approx:
        summary = summary.join(exact_quantiles(df, cols, accuracy=accuracy), "column_name", "left")
    quartiles = [F.col("quantiles")[i].alias(name) for i, name in enumerate(("p25", "p50", "p75"))]
    return summary.select("column_name", "count", "mean", "stddev", "min", *quartiles, "max")


def fill_audit(df: DataFrame, cols: Sequence[str], sentinel: str = "1900-01-01") -> DataFrame:
    """Check that filling dates with a sentinel created as many sentinels as there were nulls.

    Counts the null cells of the raw text columns and, after parsing and filling, the cells
    equal to the sentinel - both in the same single pass. Unparseable text and a real
    sentinel date both make the audit fail, which is the point of the check.
    """
    day = F.lit(dt.date.fromisoformat(sentinel))
    nulls = sum((F.count_if(F.col(c).isNull()) for c in cols), F.lit(0)).cast("bigint")
    sentinels = sum((F.count_if(F.coalesce(parse_ymd_date(c), day) == day) for c in cols), F.lit(0)).cast("bigint")
    return audit_counts(df, nulls, sentinels)


def audit_counts(df: DataFrame, nulls: Column, sentinels: Column) -> DataFrame:
    """One row with two aggregates of ``df``, missing cells and sentinels, and whether they agree."""
    counts = df.agg(nulls.alias("null_cells"), sentinels.alias("sentinel_cells"))
    return counts.withColumn(
        "status",
        F.when(F.col("null_cells") == F.col("sentinel_cells"), F.lit("OK")).otherwise(
            F.format_string("Fill data error: %d != %d", F.col("sentinel_cells"), F.col("null_cells"))
        ),
    )


def quality_summary(df: DataFrame, side: str, entity_col: str) -> DataFrame:
    """One report row: rows, columns, missing cells and distinct entities of a table."""
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        total_missing(df).alias("null_cells"),
        F.count_distinct(entity_col).cast("bigint").alias("distinct_companies"),
    ).select(
        F.lit(side).alias("side"),
        "row_count",
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        "null_cells",
        "distinct_companies",
    )


def quality_report(dirty: DataFrame, clean: DataFrame, entity_col: str) -> DataFrame:
    """Before/after report of a cleaning job: one row per side."""
    return quality_summary(dirty, "dirty", entity_col).unionByName(quality_summary(clean, "clean", entity_col))


def column_report(dirty: DataFrame, clean: DataFrame) -> DataFrame:
    """Per column of either table: its type and missing cells before and after cleaning.

    A column that one of the tables lacks has no type and no count on that side.
    """

    def side(df: DataFrame, name: str) -> DataFrame:
        types = F.create_map(*[F.lit(x) for f in df.schema.fields for x in (f.name, f.dataType.simpleString())])
        return null_profile(df).select("column_name", types[F.col("column_name")].alias(f"{name}_type"), F.col("null_count").alias(f"{name}_nulls"))

    return side(dirty, "dirty").join(side(clean, "clean"), "column_name", "full").select("column_name", "dirty_type", "clean_type", "dirty_nulls", "clean_nulls")


@dataclass(frozen=True)
class TableCounts:
    """Rows of a table, and the type and missing cells of each of its columns."""

    rows: int
    types: dict[str, str]
    missing: dict[str, int]


def count_on_the_way(df: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, Callable[[DataFrame], TableCounts]]:
    """``df``, set up to count its rows and missing cells when it is next computed, and their counts.

    After that, call the second result with ``df`` or a written copy of it. Tasks that run again
    after an executor is lost can count their rows twice; the number of rows gives that away, and
    then the copy is counted instead.
    """
    types = {c: df.schema[c].dataType.simpleString() for c in cols}
    counts = [F.count(F.lit(1)).alias("rows"), *[F.count_if(_missing(df, c)).alias(f"c{i}") for i, c in enumerate(cols)]]
    seen = Observation()

    def found(same: DataFrame) -> TableCounts:
        rows = same.count()
        if not rows:  # Spark skips the counting in a plan that it knows to be empty
            return TableCounts(0, types, dict.fromkeys(cols, 0))
        got = seen.get
        if got["rows"] != rows:
            got = same.agg(*counts).first().asDict()
        return TableCounts(got["rows"], types, {c: got[f"c{i}"] for i, c in enumerate(cols)})

    return df.observe(seen, *counts), found


def reports_from_counts(
    dirty: TableCounts, clean: TableCounts, dirty_entities: DataFrame, clean_entities: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The tables of ``quality_report`` and ``column_report`` from counts taken on the way.

    The last two arguments hold one row each: the number of distinct entities of that side.
    """
    spark = dirty_entities.sparkSession
    sides = [
        entities.select(
            F.lit(side).alias("side"), F.lit(counts.rows).cast("bigint").alias("row_count"), F.lit(len(counts.types)).cast("int").alias("column_count"),
            F.lit(sum(counts.missing.values())).cast("bigint").alias("null_cells"), F.col(entities.columns[0]).alias("distinct_companies"),
        )
        for side, counts, entities in (("dirty", dirty, dirty_entities), ("clean", clean, clean_entities))
    ]
    names = dict.fromkeys([*dirty.types, *clean.types])
    columns = [(n, dirty.types.get(n), clean.types.get(n), dirty.missing.get(n), clean.missing.get(n)) for n in names]
    schema = "column_name string, dirty_type string, clean_type string, dirty_nulls bigint, clean_nulls bigint"
    return sides[0].unionByName(sides[1]), spark.createDataFrame(columns, schema)
