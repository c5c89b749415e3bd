"""Access to the Parquet tables of a catalog folder and to its fixed term lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A term list is configuration, read once into the driver to build expressions. Anything
# longer than this is not a term list and is refused rather than collected.
MAX_TERMS = 10_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a catalog folder (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def terms_for_role(terms: DataFrame, role: str) -> list[str]:
    """The ordered terms of one role of a ``(role, position, term)`` table.

    The list is bounded configuration (vocabularies and stop words), checked against
    ``MAX_TERMS`` before it is brought to the driver.
    """
    rows = (
        terms.filter(F.col("role") == role)
        .select("position", "term")
        .orderBy("position", "term")
        .limit(MAX_TERMS + 1)
        .collect()
    )
    if len(rows) > MAX_TERMS:
        raise ValueError(f"term list {role!r} has more than {MAX_TERMS} entries")
    return [r["term"] for r in rows]


def terms_by_role(terms: DataFrame, roles: list[str]) -> dict[str, list[str]]:
    """The ordered terms of several roles, read in one pass (same bound as ``terms_for_role``)."""
    rows = (
        terms.filter(F.col("role").isin(*roles))
        .select("role", "position", "term")
        .orderBy("role", "position", "term")
        .limit(MAX_TERMS * len(roles) + 1)
        .collect()
    )
    out: dict[str, list[str]] = {r: [] for r in roles}
    for row in rows:
        out[row["role"]].append(row["term"])
    for role, listed in out.items():
        if len(listed) > MAX_TERMS:
            raise ValueError(f"term list {role!r} has more than {MAX_TERMS} entries")
    return out
