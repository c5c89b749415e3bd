"""Where jobs put intermediate and output data.

Jobs that must cut lineage or write a table (CSV round trips, streaming sinks, checkpoints)
use the shared folder the cluster names in ``spark.checkpoint.dir``, so that data written by
one executor is readable by all and survives the loss of any of them. A machine-local
temporary folder is only taken when Spark runs in local mode and no folder is configured.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for ``DataFrame.checkpoint``.

    Reads ``spark.checkpoint.dir``; if it is unset and Spark runs in this one process, a fresh
    folder under the system temp directory is created and registered. On a cluster an unset
    folder is an error: executors cannot share a machine-local path.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        jsc = spark.sparkContext._jsc
        current = jsc.sc().getCheckpointDir()
        if current.isDefined():
            root = current.get()
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors "
                "(for example on HDFS or object storage) before running this job"
            )
        # One process does all the work here, so its own temporary folder is shared enough.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tablewash-"))
        root = spark.sparkContext._jsc.sc().getCheckpointDir().get()
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    return _join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, name: str = "materialized") -> DataFrame:
    """Compute ``df`` once into a Parquet table in the shared folder and read it back.

    Used where a plan forks into several consumers (the cleaning job reads its base table for
    medians, means, vocabularies and name resolution), so the base is computed once, a lost
    executor re-reads the written files instead of recomputing from the raw scan, and
    adaptive execution plans the readers from the table's real size. Unlike
    ``DataFrame.checkpoint`` on an uncached plan, the data is computed only once.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _join(root: str, leaf: str) -> str:
    if "://" in root:
        return root.rstrip("/") + "/" + leaf
    return os.path.join(root, leaf)
