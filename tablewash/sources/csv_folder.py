"""Headed CSV folders: the clean catalog's exchange format.

Spark writes a folder of part files, one per task, so the write is parallel and a lost task
only rewrites its own part. Files from elsewhere can be large, and are read by many tasks each. The dialect matches what spreadsheet tools and pandas expect:
comma separator, double-quote quoting with doubled quotes inside, quoted line breaks, no
trimming of leading or trailing white space, and an empty field for both null and the empty
string (so an empty string reads back as null).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewash.session import materialize
from tablewash.sources.csv_records import csv_records
from tablewash.sources.deliveries import NULL_TOKENS, NUMBER_PATTERN, record_fields


def write_csv_folder(
    df: DataFrame,
    path: str,
    drop: Sequence[str] = (),
    mode: str = "errorifexists",
    order_by: str | None = None,
) -> str:
    """Write ``df`` (without the ``drop`` columns) as a headed CSV folder at ``path``.

    With ``order_by``, the part files hold the rows in that order when read one after another by
    name; the sort deals ranges of rows to the tasks.
    """
    out = df.orderBy(order_by) if order_by else df
    out = out.drop(*drop) if drop else out
    (
        out.write.mode(mode)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", "")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )
    return path


def read_csv_folder(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    null_tokens: Sequence[str] = NULL_TOKENS,
    text_columns: Sequence[str] = (),
    order_column: str | None = None,
) -> DataFrame:
    """Read headed CSV files, honouring quoted commas, quotes and line breaks.

    With a ``schema``, each file is read whole by one task of Spark's reader, which suits the folders
    that ``write_csv_folder`` makes. An empty field is null, as is one that does not fit its type.

    Without one, files of any size are divided among tasks (``csv_records``) and may come from
    anywhere. The first file's header names the columns. A short record lacks its last values; one
    with more fields than the header is an error. Fields equal to one of ``null_tokens`` (``NA``,
    ``null``, ``NaN``, ``#N/A`` ...) become null and the types are inferred from all rows
    (``infer_types``), but for ``text_columns``. ``order_column`` adds each row's place in the
    folder: file, then record. The parsed rows are written down once, in the shared folder.
    """
    if schema is not None:
        reader = (
            spark.read.option("header", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("dateFormat", "yyyy-M-d")
        )
        return reader.schema(schema).csv(path)
    records = csv_records(spark, path).select(
        F.struct(F.col("file").alias("file_name"), F.col("position").alias("line")).alias("_place"), record_fields(F.col("record")).alias("_fields")
    )
    records = materialize(records, "csv-fields")
    headers = records.filter("_place.line = 0")
    first = headers.agg(F.min_by("_fields", "_place")).first()[0] or []
    names = [name.removeprefix("\ufeff") for name in first]
    too_long = F.raise_error(F.lit(f"a record has more than the {len(names)} fields of the header"))
    fields = F.when(F.size("_fields") > len(names), too_long).otherwise(F.col("_fields"))
    values = [_null_token_to_null(F.try_element_at("_fields", F.lit(i + 1)), null_tokens).alias(name) for i, name in enumerate(names)]
    rows = records.filter("_place.line > 0").withColumn("_fields", fields)
    typed = infer_types(rows.select(*values), text_columns)
    if order_column is None:
        return rows.select(*values).select(*typed)
    return rows.select(F.col("_place").alias(order_column), *values).select(order_column, *typed)


def infer_types(df: DataFrame, text_columns: Sequence[str] = ()) -> list[Column]:
    """The text columns of ``df``, cast to the narrowest type that all their values fit.

    Whole numbers give ``bigint``, other numbers ``double``. Columns without values,
    and those in ``text_columns``, stay text. All columns are judged in one pass.
    """
    judged = [c for c in df.columns if c not in text_columns]
    if not judged:
        return [F.col(f"`{c}`") for c in df.columns]
    cells = {c: F.col(f"`{c}`") for c in judged}
    fits = df.agg(*[
        F.struct(
            F.every(F.when(v.isNotNull(), v.rlike(r"^[+-]?\d+$") & v.try_cast("bigint").isNotNull())).alias("bigint"),
            F.every(v.rlike(NUMBER_PATTERN)).alias("double"),
        ).alias(f"c{i}")
        for i, v in enumerate(cells.values())
    ]).first()
    types = {c: next((t for t in ("bigint", "double") if fits[i][t]), "string") for i, c in enumerate(judged)}
    return [F.col(f"`{c}`").cast(types.get(c, "string")).alias(c) for c in df.columns]


def _null_token_to_null(c: Column, null_tokens: Sequence[str]) -> Column:
    return F.when(~c.isin(*null_tokens), c)
