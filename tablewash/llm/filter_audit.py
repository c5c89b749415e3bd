"""What each quality filter removes, in every order in which the filters could run.

Rows are first counted by part and by the set of filters that they fail. For each part these
counts become a decision diagram with one level for each filter: a node leads to the rows that
pass the filter and to those that fail it, and equal nodes are stored once. Along the path that
passes everything, the rows that branch off at a level are those that its filter removes. Swapping
two neighbouring levels touches only their own nodes, and one such swap leads from each order of
the filters to the next, until all have been seen.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewash.sources import read_table

# Eight filters have 40,320 orders; with more, the report itself would outgrow its use.
MOST_FILTERS = 8
WORD_BREAKS = r"[\x20\x09-\x0D]+"


def adjacent_swaps(n: int) -> Iterator[int]:
    """Where to swap neighbours, again and again, so that ``n`` things take each order once."""
    if n < 2:
        return
    at_end = True
    for swap in chain(adjacent_swaps(n - 1), [None]):
        # The last thing travels to the other end; then the others move on to their next order.
        yield from reversed(range(n - 1)) if at_end else range(n - 1)
        if swap is not None:
            yield swap + at_end
        at_end = not at_end


class FailureDiagram:
    """Counts of rows by the filters that they fail, with one level for each filter.

    ``counts`` maps each set of failures, as bits, to a tuple of counts. ``levels[i]`` lists the
    nodes of level ``i`` as pairs of node numbers one level down (passing, failing), and
    ``weights[i]`` what lies below each node.
    """

    def __init__(self, counts: dict[int, tuple[int, ...]], filters: int):
        self.order = list(range(filters))
        width = len(next(iter(counts.values())))
        known: dict = {}
        # Leaves in the order of their bits, the first filter highest.
        below = [
            known.setdefault(counts.get(sum(1 << f for f in self.order if leaf >> (filters - 1 - f) & 1), (0,) * width), len(known))
            for leaf in range(1 << filters)
        ]
        self.levels: list[list[tuple[int, int]]] = []
        self.weights = [list(known)]
        for _ in self.order:
            known = {}
            below = [known.setdefault(pair, len(known)) for pair in zip(below[::2], below[1::2])]
            self.levels.insert(0, list(known))
            self.weights.insert(0, self._weigh(self.levels[0], self.weights[0]))

    @staticmethod
    def _weigh(nodes: list[tuple[int, int]], below: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
        return [tuple(a + b for a, b in zip(below[passing], below[failing])) for passing, failing in nodes]

    def swap(self, level: int) -> None:
        """Exchange the filters of ``level`` and the level below it."""
        lower, known = self.levels[level + 1], {}
        self.levels[level] = [
            tuple(known.setdefault((lower[passing][side], lower[failing][side]), len(known)) for side in (0, 1))
            for passing, failing in self.levels[level]
        ]
        self.levels[level + 1] = list(known)
        self.weights[level + 1] = self._weigh(self.levels[level + 1], self.weights[level + 2])
        self.order[level : level + 2] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[int, tuple[int, ...], tuple[int, ...]]]:
        """Each filter in order, with the counts of what it removes and of what is left after it."""
        node = 0
        for level, number in enumerate(self.order):
            node, failing = self.levels[level][node]
            yield number, self.weights[level + 1][failing], self.weights[level + 1][node]


def audit_filters(
    rows: DataFrame, filters: Sequence[str], part_col: str, losses: Sequence[str] = (), count_col: str | None = None
) -> DataFrame:
    """Effect of every filter at every place of every order, for each part of the table.

    ``filters`` and ``losses`` name boolean columns: which filters a row fails, and which kinds
    of rows to count among those removed (null is false for both). ``count_col`` says how many
    rows each row stands for, if not one. A null part is a part of its own.

    Returns, for each part, order and step (from 1): ``part_col, filter_order`` (the names in
    order), ``step, filter, kept`` (rows left after the step), ``removed, redundant`` (rows failing
    this filter that an earlier one removed), ``unique_fails`` (rows failing no other filter),
    ``shapley`` (``removed`` of this filter, summed over all orders) and one ``lost_...`` column for
    each of ``losses``. Parts without rows have no result, so an empty table gives an empty one.
    """
    if not 0 < len(filters) <= MOST_FILTERS:
        raise ValueError(f"between 1 and {MOST_FILTERS} filters can be compared in all orders")
    names, lost = list(filters), [f"lost_{name}" for name in losses]
    true = lambda name: F.coalesce(F.col(name), F.lit(False))
    mask = sum((true(name).cast("int") * (1 << i) for i, name in enumerate(names)), F.lit(0))
    n = F.lit(1) if count_col is None else F.col(count_col)
    counted = rows.groupBy(F.col(part_col).alias("part"), mask.alias("mask")).agg(
        F.sum(n).cast("long").alias("rows"),
        *[F.coalesce(F.sum(F.when(true(name), n)), F.lit(0)).cast("long").alias(column) for name, column in zip(losses, lost)],
    )

    def all_orders(part: pd.DataFrame) -> pd.DataFrame:
        counts = {int(mask): tuple(map(int, values)) for mask, *values in part.drop(columns="part").itertuples(index=False)}
        diagram = FailureDiagram(counts, len(names))
        fails = [sum(values[0] for mask, values in counts.items() if mask >> i & 1) for i in range(len(names))]
        alone = [counts.get(1 << i, (0,))[0] for i in range(len(names))]
        removed_in_all, found = [0] * len(names), []
        for swap in chain([None], adjacent_swaps(len(names))):
            if swap is not None:
                diagram.swap(swap)
            order = [names[i] for i in diagram.order]
            for step, (i, removed, kept) in enumerate(diagram.steps(), 1):
                removed_in_all[i] += removed[0]
                found.append((part["part"].iloc[0], order, step, i, kept[0], removed[0], fails[i] - removed[0], alone[i], *removed[1:]))
        columns = ["part", "filter_order", "step", "filter", "kept", "removed", "redundant", "unique_fails", *lost]
        result = pd.DataFrame(found, columns=columns)
        result["shapley"] = result["filter"].map(dict(enumerate(removed_in_all)))
        result["filter"] = result["filter"].map(dict(enumerate(names)))
        return result

    kind = dict(counted.dtypes)["part"]
    sums = "".join(f", `{column}` long" for column in lost)
    schema = f"part {kind}, filter_order array<string>, step int, filter string, kept long, removed long, redundant long, unique_fails long{sums}, shapley long"
    # At most one row for each set of failures and part.
    return counted.groupBy("part").applyInPandas(all_orders, schema).withColumnRenamed("part", part_col)


def count_later_copies(rows: DataFrame, id_col: str, text_hash: str, out: str, count_col: str) -> DataFrame:
    """Equal rows counted, told apart by ``out``: whether a row with a smaller id has the same text.

    ``text_hash`` identifies the text. Columns other than the id and the hash are kept. Rows that
    share the smallest id of a text are no copies, and rows without an id are never copies. Copies
    are counted before they meet, so that a very common text costs no more than others.
    """
    kept = [c for c in rows.columns if c not in (id_col, text_hash)]
    same = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    named = F.col(id_col).isNotNull()
    groups = same.groupBy(text_hash, *kept).agg(
        F.sum("_n").alias("_all"),
        F.coalesce(F.sum(F.when(~named, F.col("_n"))), F.lit(0)).alias("_unnamed"),
        F.min(F.when(named, F.struct(F.col(id_col).alias("id"), F.col("_n").alias("n")))).alias("_first"),
    )
    is_first = F.col("_first.id") == F.min("_first.id").over(Window.partitionBy(text_hash))
    originals = F.col("_unnamed") + F.when(is_first, F.col("_first.n")).otherwise(0)
    split = groups.withColumn("_originals", F.coalesce(originals, F.col("_unnamed")))
    both = F.array(
        F.struct(F.lit(False).alias(out), F.col("_originals").alias(count_col)),
        F.struct(F.lit(True).alias(out), (F.col("_all") - F.col("_originals")).alias(count_col)),
    )
    return split.select(*kept, F.inline(both)).filter(F.col(count_col) > 0)


def text_failures(text: Column, words: Column) -> dict[str, Column]:
    """The text filters of the audit, each true for a text that it removes.

    ``A``: under 50 words. ``B``: under 65 distinct words in 100. ``C``: over 5 capital letters (A to
    Z) in 100 characters. ``D``: a sign that prose rarely has. Words lie between ASCII white space.
    """
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 50,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 65,
        "C": capitals * 100 > F.length(text) * 5,
        "D": text.rlike(r"[#$%&*|]"),
    }


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """All orders of five filters over every source, with the good and toxic documents they cost.

    The four text filters are those of ``text_failures``; ``E`` removes a text that a document with
    a smaller id has too. A null text is empty, and a null source is the part ``''``.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, WORD_BREAKS), "")
    failures = text_failures(text, F.col("words"))
    docs = read_table(spark, data_dir, "documents").withColumn("words", words).select(
        "doc_id",
        F.coalesce("source", F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("text_hash"),
        *[failed.alias(name) for name, failed in failures.items()],
    )
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    counted = count_later_copies(docs.join(labels, "doc_id", "left"), "doc_id", "text_hash", "E", "rows")
    report = audit_filters(counted, [*failures, "E"], "part", ["good", "toxic"], "rows")
    return report.select(
        "part", F.array_join("filter_order", "").alias("filter_order"), "step", "kept", "removed", "redundant", "unique_fails",
        F.col("lost_good").alias("good_lost"), F.col("lost_toxic").alias("toxic_lost"), "shapley",
    )


DOCUMENT_FILTER_AUDIT_SQL = r"""
WITH texts AS (
  SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text FROM documents
), words AS (
  SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM texts
), failures AS (
  SELECT part, doc_id,
    [len(words) < 50,
     100 * len(list_distinct(words)) < 65 * len(words),
     100 * length(regexp_replace(text, '[^A-Z]+', '', 'g')) > 5 * length(text),
     regexp_matches(text, '[#$%&*|]'),
     doc_id > min(doc_id) OVER (PARTITION BY text)] AS failed
  FROM words
), judged AS (
  SELECT part, failed, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic, count(*) AS n
  FROM failures LEFT JOIN labels USING (doc_id) GROUP BY ALL
), letters AS (
  SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS l
), orders AS (
  SELECT [ascii(x) - 64 FOR x IN [a.l, b.l, c.l, d.l, e.l]] AS places, a.l || b.l || c.l || d.l || e.l AS filter_order
  FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.l, b.l, c.l, d.l, e.l])) = 5
), placed AS (
  SELECT part, filter_order, step, places[step] AS filter, n, good, toxic, failed[places[step]] AS fails,
    list_bool_or([failed[p] FOR p IN places[1:step - 1]]) IS TRUE AS gone,
    list_sum([failed[p]::INT FOR p IN places]) AS failures
  FROM judged, orders, (SELECT unnest([1, 2, 3, 4, 5]) AS step)
), steps AS (
  SELECT part, filter_order, step, filter,
    sum(n) FILTER (NOT gone AND NOT fails) AS kept, sum(n) FILTER (fails AND NOT gone) AS removed,
    sum(n) FILTER (fails AND gone) AS redundant, sum(n) FILTER (fails AND failures = 1) AS unique_fails,
    sum(n) FILTER (fails AND NOT gone AND good) AS good_lost, sum(n) FILTER (fails AND NOT gone AND toxic) AS toxic_lost
  FROM placed GROUP BY ALL
)
SELECT part, filter_order, step::INTEGER AS step, coalesce(kept, 0)::BIGINT AS kept, coalesce(removed, 0)::BIGINT AS removed,
  coalesce(redundant, 0)::BIGINT AS redundant, coalesce(unique_fails, 0)::BIGINT AS unique_fails,
  coalesce(good_lost, 0)::BIGINT AS good_lost, coalesce(toxic_lost, 0)::BIGINT AS toxic_lost,
  coalesce(sum(removed) OVER (PARTITION BY part, filter), 0)::BIGINT AS shapley
FROM steps
"""
