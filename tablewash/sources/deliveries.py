"""Catalog deliveries: whole CSV files stored one per row, parsed into typed catalog records.

Each delivery row carries a complete headed CSV file in its ``body`` column. Parsing runs
entirely in the JVM with built-in regex functions, one body per task row, so it scales with
the number of deliveries and needs no Python:

1. a leading byte-order mark is dropped;
2. ``regexp_extract_all`` cuts the body into records - fields joined by commas, up to an LF or
   CRLF line end; blank lines are skipped, and a carriage return elsewhere is text. Only a quote
   that opens a field is a quote: it may then hold commas, doubled quotes and line breaks. Inside
   other text it is a plain character;
3. each record is cut into fields with a second pattern, and quoted fields are unquoted;
4. the first record is the header; the others are exploded with their 1-based ``record_no``;
5. fields are matched to columns by the header's names, so files may order columns freely;
6. records whose field count differs from the header's column count are set aside.

The patterns use possessive quantifiers over character classes, which Java runs without
recursion, so a 5,000-character quoted synopsis costs no stack.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The catalog columns a delivery carries, in catalog order, with their types.
CATALOG_COLUMNS: tuple[tuple[str, str], ...] = (
    ("movie_link", "string"),
    ("movie_title", "string"),
    ("movie_info", "string"),
    ("critics_consensus", "string"),
    ("content_rating", "string"),
    ("genres", "string"),
    ("directors", "string"),
    ("authors", "string"),
    ("actors", "string"),
    ("original_release_date", "string"),
    ("streaming_release_date", "string"),
    ("runtime", "double"),
    ("production_company", "string"),
    ("tomatometer_status", "string"),
    ("tomatometer_rating", "double"),
    ("tomatometer_count", "bigint"),
    ("audience_status", "string"),
    ("audience_rating", "double"),
    ("audience_count", "bigint"),
    ("tomatometer_top_critics_count", "bigint"),
    ("tomatometer_fresh_critics_count", "bigint"),
    ("tomatometer_rotten_critics_count", "bigint"),
)

# Field values read as missing, compared with the whole field after unquoting: the empty
# field and the usual spreadsheet and dataframe spellings of "not available".
NULL_TOKENS: tuple[str, ...] = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#NA", "#N/A", "#N/A N/A",
)

# A quoted section from an opening quote to its closing one, or to the end of an unclosed file.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+(?:"|\z)'
_FIELD = rf'(?:{_QUOTED}[^,\n]*+|[^",\n][^,\n]*+)?+'
# One record, up to (not including) the line feed.
RECORD_PATTERN = rf"(?=[^\n]){_FIELD}(?:,{_FIELD})*+"
# One field, preceded by the comma that a leading comma on the record guarantees.
FIELD_PATTERN = rf",({_FIELD})"
# The quoted section of a field and the text after it, which belongs to the value too.
_SECTIONS = r'(?s)^"([^"]*+(?:""[^"]*+)*+)"?(.*)$'


def _unquote(field: Column) -> Column:
    inner = F.replace(F.regexp_extract(field, _SECTIONS, 1), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), F.concat(inner, F.regexp_extract(field, _SECTIONS, 2))).otherwise(field)


def _raw_fields(record: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)


def record_fields(record: Column) -> Column:
    """The unquoted fields of one CSV record, as ``array<string>``."""
    return F.transform(_raw_fields(record), _unquote)


def _body_records(body: Column) -> Column:
    """The records of a CSV body as text, the header first."""
    lines = F.regexp_extract_all(F.regexp_replace(body, "^\\x{feff}", ""), F.lit(RECORD_PATTERN), 0)
    return F.array_remove(F.transform(lines, lambda r: F.regexp_replace(r, r"\r\z", "")), "")


def _data_records(records: Column) -> Column:
    return F.slice(records, 2, F.greatest(F.size(records) - 1, F.lit(0)))


def parse_delivery_records(
    files: DataFrame,
    keep: Sequence[str] = ("file_id",),
    body: str = "body",
) -> DataFrame:
    """One row per data record of every delivery.

    Returns the ``keep`` columns plus ``record_no`` (1-based, counting every data record),
    ``header`` (the file's column names), ``record`` (its text as delivered), ``fields`` (its
    unquoted values) and ``n_fields``. Copies of a delivery logged twice must be removed by the
    caller first.
    """
    records = files.select(*keep, _body_records(F.col(body)).alias("_records"))
    # Fields are cut before the explode, so that a filter on their number doesn't cut them again.
    parsed = F.transform(_data_records(F.col("_records")), lambda r: F.struct(r.alias("record"), record_fields(r).alias("fields")))
    exploded = records.select(
        *keep, record_fields(F.try_element_at("_records", F.lit(1))).alias("header"), F.posexplode(parsed).alias("_pos", "_parsed")
    )
    return exploded.select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias("record_no"),
        "header",
        "_parsed.record",
        "_parsed.fields",
        F.size("_parsed.fields").alias("n_fields"),
    )


def well_formed_record_count(body: Column, expected_fields: int = len(CATALOG_COLUMNS)) -> Column:
    """Number of data records of a CSV body with exactly ``expected_fields`` fields."""
    counts = F.transform(_data_records(_body_records(body)), lambda r: F.size(_raw_fields(r)))
    return F.size(F.filter(counts, lambda n: n == F.lit(expected_fields)))


# Numbers as people and spreadsheets write them; the parser alone would take "95d" as well.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+|(?i:inf|infinity))([eE][+-]?\d+)?\s*$"


def _typed(value: Column, type_name: str) -> Column:
    """Parse text to a catalog type; whole numbers written as ``87.0`` count as integers."""
    if type_name == "string":
        return value
    value = F.when(value.rlike(NUMBER_PATTERN), value)
    if type_name == "bigint":
        as_double = value.try_cast("double")
        integral = F.when(
            (F.abs(as_double) < F.lit(9.0e18)) & (as_double == F.floor(as_double)),
            as_double.cast("bigint"),
        )
        return F.coalesce(value.try_cast("bigint"), integral)
    return value.try_cast(type_name)


def catalog_values(columns: Sequence[tuple[str, str]] = CATALOG_COLUMNS) -> list[Column]:
    """Typed catalog columns of a parsed record, matched to the header by name.

    Null tokens become null, other text is kept exactly, and numbers that do not parse
    become null. A column the header does not name is null.
    """
    out = []
    for name, type_name in columns:
        pos = F.array_position(F.col("header"), F.lit(name)).cast("int")
        raw = F.when(pos > 0, F.try_element_at(F.col("fields"), pos))
        value = F.when(~raw.isin(*NULL_TOKENS), raw)
        out.append(_typed(value, type_name).alias(name))
    return out


def typed_catalog_records(
    records: DataFrame,
    keep: Sequence[str] = ("file_id", "record_no"),
    columns: Sequence[tuple[str, str]] = CATALOG_COLUMNS,
) -> DataFrame:
    """Well-formed records (exactly one field per catalog column) as typed catalog rows."""
    good = records.filter(F.col("n_fields") == F.lit(len(columns)))
    return good.select(*keep, *catalog_values(columns))


def malformed_records(
    records: DataFrame,
    keep: Sequence[str] = ("file_id", "record_no"),
    expected_fields: int = len(CATALOG_COLUMNS),
) -> DataFrame:
    """Records set aside because their field count is not ``expected_fields``, as delivered."""
    return records.filter(F.col("n_fields") != F.lit(expected_fields)).select(
        *keep, "n_fields", F.col("record").alias("raw_record")
    )
