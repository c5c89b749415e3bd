"""Canonical spellings of names that keep arriving, without resolving all names anew.

The index holds what ``canonicalize_names`` needs to know of the names so far: the first ``k`` rows of
each key, the pairs of similar keys, and the spelling chosen for each name. New rows are compared
with all known keys, but only if their own key is new; then only the names vote again whose rows, or
those of a name similar to them, have changed. The result is that of resolving all rows together.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewash.operators.matching import similar_key_pairs, token_key, vote_for_names
from tablewash.session import materialize

_TABLES = ("rows", "pairs", "mapping")


@dataclass(frozen=True)
class NameIndex:
    """Names known so far. ``rows``: ``key, row_id, name``; ``pairs``: ``qkey, tkey, score`` of similar
    keys in both directions; ``mapping``: ``key, name, canonical`` of every name."""

    rows: DataFrame
    pairs: DataFrame
    mapping: DataFrame
    threshold: float = 85.0
    k: int = 5
    version: int = 0

    @classmethod
    def empty(cls, spark: SparkSession, threshold: float = 85.0, k: int = 5) -> NameIndex:
        table = lambda schema: spark.createDataFrame([], schema)
        return cls(
            table("key string, row_id long, name string"), table("qkey string, tkey string, score double"),
            table("key string, name string, canonical string"), threshold, k,
        )

    @classmethod
    def read(cls, spark: SparkSession, folder: str, threshold: float = 85.0, k: int = 5) -> NameIndex:
        """The latest index that ``write`` put into ``folder``, with the same settings."""
        latest = spark.read.parquet(f"{folder}/rows").agg(F.coalesce(F.max("version"), F.lit(0))).first()[0]
        return cls(*[spark.read.parquet(f"{folder}/{name}").filter(F.col("version") == latest).drop("version") for name in _TABLES], threshold, k, latest)

    def write(self, folder: str) -> str:
        """Write the index beside its earlier versions. Fails if another one took its place already."""
        for name in reversed(_TABLES):  # the rows last, as they tell the version
            getattr(self, name).write.parquet(f"{folder}/{name}/version={self.version}")
        return folder

    def add(self, df: DataFrame, name_col: str, order_col: str) -> NameIndex:
        """The index with the rows of ``df`` added; ``order_col`` is a long, and places them among all rows.

        Null names are left out.
        """
        added = df.select(F.col(name_col).alias("name"), F.col(order_col).cast("long").alias("row_id")).filter("name IS NOT NULL")
        added = added.withColumn("key", token_key("name"))
        first = Window.partitionBy("key").orderBy("row_id", "name")
        limited = added.withColumn("_r", F.row_number().over(first)).filter(F.col("_r") <= self.k).drop("_r")
        rows = self.rows.withColumn("_old", F.lit(True)).unionByName(limited.withColumn("_old", F.lit(False)))
        rows = materialize(rows.withColumn("_r", F.row_number().over(first)).filter(F.col("_r") <= self.k).drop("_r"), "name-rows")

        keys = rows.groupBy("key").agg(F.count("*").alias("n_rows"), F.min("_old").alias("_same"), F.max("_old").alias("_known"))
        keys = materialize(keys.withColumn("len", F.length("key")), "name-keys")
        found = similar_key_pairs(keys, self.threshold, ~F.col("_known"))
        found = found.unionByName(found.select(F.col("tkey").alias("qkey"), F.col("qkey").alias("tkey"), "score")).distinct()
        pairs = materialize(self.pairs.unionByName(found), "name-pairs")

        changed = keys.filter("NOT _same").select("key")
        touched = pairs.join(changed.withColumnRenamed("key", "tkey"), "tkey", "left_semi").select(F.col("qkey").alias("key"))
        voters = materialize(changed.unionByName(touched).distinct(), "name-voters")
        own = voters.select(F.col("key").alias("qkey"), F.col("key").alias("tkey"), F.lit(100.0).alias("score"))
        searched = pairs.join(voters.withColumnRenamed("key", "qkey"), "qkey", "left_semi")
        chosen = vote_for_names(own.unionByName(searched), rows, self.k)

        names = self.mapping.select("key", "name", F.col("canonical").alias("_before")).unionByName(
            added.select("key", "name", F.lit(None).cast("string").alias("_before"))
        )
        names = names.groupBy("key", "name").agg(F.max("_before").alias("_before"))
        # Another spelling of a key whose rows are all known shares the choice of that key.
        known = self.mapping.groupBy("key").agg(F.first("canonical").alias("_of_key"))
        mapping = names.join(chosen, "key", "left").join(known, "key", "left").select(
            "key", "name", F.coalesce("canonical", "_before", "_of_key").alias("canonical")
        )
        return NameIndex(rows.drop("_old"), pairs, materialize(mapping, "name-mapping"), self.threshold, self.k, self.version + 1)
