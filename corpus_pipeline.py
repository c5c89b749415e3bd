"""From raw documents to packed training sequences, stage by stage.

Each stage takes what the one before it kept and is written as Parquet before the next one
reads it, so a failed stage can be run again by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewash.llm.decontamination import drop_contaminated
from tablewash.llm.packing import pack_stage
from tablewash.llm.quality import keep_good_documents
from tablewash.llm.repeats import remove_repeats_stage
from tablewash.llm.simhash import keep_one_of_each_group
from tablewash.session import materialize
from tablewash.sources import read_table

STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", remove_repeats_stage),
    ("benchmark_passages", drop_contaminated),
    ("packing", pack_stage),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of the documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
