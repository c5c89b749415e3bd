"""Block lists that change over time, applied to web captures as of the moment of each fetch.

A list's dated entries (a domain or a part of a site is blocked from one day, allowed again
from another) become validity intervals. Captures meet the entries of their host's domains
and are judged by those in force when they were fetched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``domain, path_prefix, valid_from, valid_to`` of each stretch of time an entry was blocked.

    ``entries`` has ``domain, path_prefix, action, dated``; a null ``path_prefix`` means the
    whole domain, and ``action`` is ``block`` or ``allow``. An entry's state holds until its
    next date; of several on one date, ``block`` counts. ``valid_to`` is exclusive, and null
    while the entry stands. Rows without a domain or a date are ignored.
    """
    known = entries.filter("domain IS NOT NULL AND dated IS NOT NULL AND action IN ('block', 'allow')").select(
        F.lower("domain").alias("domain"), F.coalesce("path_prefix", F.lit("/")).alias("path_prefix"), "action", "dated"
    )
    changes = known.groupBy("domain", "path_prefix", "dated").agg(F.max("action").alias("action"))
    entry = Window.partitionBy("domain", "path_prefix").orderBy("dated")
    return (
        changes.withColumn("valid_to", F.lead("dated").over(entry))
        .filter("action = 'block'")
        .select("domain", "path_prefix", F.col("dated").alias("valid_from"), "valid_to")
    )


def filter_captures(captures: DataFrame, entries: DataFrame, id_col: str, url_col: str, fetched_col: str) -> DataFrame:
    """``id_col, url, fetched, host, blocked, matched`` for every capture.

    ``matched`` lists the entries in force at fetch time (``domain/path``), sorted. An entry
    covers its domain and all subdomains. A capture whose URL has no host, or without a fetch
    time, is not blocked. Repeated captures keep their rows; other columns are ignored.
    """
    rows = captures.select(
        F.col(id_col).alias("id"),
        F.col(url_col).alias("url"),
        F.col(fetched_col).alias("fetched"),
        F.lower(F.regexp_extract(F.col(url_col), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)).alias("host"),
        F.regexp_extract(F.col(url_col), r"^[^:]+://[^/?#]*(/[^?#]*)", 1).alias("path"),
    )
    # Each distinct host meets the list once, under its own name and every parent domain.
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    hosts = rows.filter("host <> ''").select("host").distinct().select("host", F.explode(parents).alias("domain"))
    rules = hosts.join(validity_intervals(entries), "domain").groupBy("host").agg(
        F.collect_list(F.struct("domain", "path_prefix", "valid_from", "valid_to")).alias("rules")
    )
    path = F.when(F.col("path") == "", "/").otherwise(F.col("path"))
    in_force = F.filter(
        "rules",
        lambda r: (r["valid_from"] <= F.col("fetched"))
        & (r["valid_to"].isNull() | (F.col("fetched") < r["valid_to"]))
        & F.startswith(path, r["path_prefix"]),
    )
    matched = F.array_sort(F.transform(in_force, lambda r: F.concat(r["domain"], r["path_prefix"])))
    judged = rows.join(rules, "host", "left").withColumn("matched", F.coalesce(matched, F.array().cast("array<string>")))
    return judged.select(F.col("id").alias(id_col), "url", "fetched", "host", (F.size("matched") > 0).alias("blocked"), "matched")
