"""Records of CSV files of any size, each file read by many tasks.

A quoted field may hold line breaks, so a task that starts somewhere in a file can't tell whether
it stands inside quotes. Each line can tell, however, what it would do in either case: open or
close quotes, or leave things as they are. Put together in order, first within each block of a
file and then over its blocks, these answers give the state at the start of every line. Lines that
start outside quotes start a record.

Only the lines of records with line breaks are brought together; all others are records already.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewash.session import materialize

# A quoted section without its closing quote, and a whole field of one line.
_OPEN = r'"[^"]*+(?:""[^"]*+)*+'
_WHOLE = rf'(?:{_OPEN}"[^,]*+|[^",][^,]*+)?+'
_ENDS_OPEN = rf"(?:{_WHOLE},)*+{_OPEN}\z"
# Text that begins a record and ends within quotes.
ENDS_QUOTED = f"^{_ENDS_OPEN}"
_STAYS_OPEN = rf'^[^"]*+(?:""[^"]*+)*+(?:\z|"[^,]*+,{_ENDS_OPEN})'


def _quoted_before(order: Column | str, keys: list[str], opens: Column, stays: Column) -> tuple[Column, Column]:
    """State before each row, from what all rows before it do to a text that is outside or inside quotes.

    ``opens`` says whether text after the row is quoted if it wasn't before, ``stays`` whether it is
    if it was. Returns a known state (null if it depends on the start) and whether it is turned.
    """
    before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    turns = F.coalesce(F.sum((opens & ~stays).cast("int")).over(before), F.lit(0))
    so_far = F.sum((opens & ~stays).cast("int")).over(Window.partitionBy(*keys).orderBy(order))
    settled = F.last(F.when(opens == stays, F.struct(opens.alias("quoted"), so_far.alias("turns"))), ignorenulls=True).over(before)
    return settled["quoted"], (turns - F.coalesce(settled["turns"], F.lit(0))) % 2 == 1


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``file, position, record``: every record of the CSV files at ``path``, as it is written.

    ``position`` counts the records of a file without gaps, from 0 for its header. Lines end in LF or
    CRLF, which is not part of a record; those within quotes are kept. Blank lines are no records.
    Only a quote that opens a field counts as one. If the last quote of a file is never closed, all
    that follows it is one record.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    lines = text.select(
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        "value",
        F.col("value").rlike(ENDS_QUOTED).alias("opens"),
        F.col("value").rlike(_STAYS_OPEN).alias("stays"),
    )
    known, turned = _quoted_before("line", ["file", "block"], F.col("opens"), F.col("stays"))
    lines = materialize(lines.withColumn("known", known).withColumn("turned", turned), "csv-lines")

    def quoted(start: Column) -> Column:
        return F.coalesce("known", start) != F.col("turned")

    after = lambda start: F.when(quoted(F.lit(start)), F.col("stays")).otherwise(F.col("opens"))
    ends = F.max_by(F.struct(after(False).alias("opens"), after(True).alias("stays")), "line").alias("end")
    blocks = lines.groupBy("file", "block").agg(ends).select("file", "block", "end.*")
    known, turned = _quoted_before("block", ["file"], F.col("opens"), F.col("stays"))
    # One short row for each block of a file.
    blocks = materialize(blocks.select("file", "block", (F.coalesce(known, F.lit(False)) != turned).alias("starts_quoted")), "csv-blocks")

    lines = lines.join(blocks, ["file", "block"]).withColumn("quoted", quoted(F.col("starts_quoted")))
    starts = ~F.col("quoted") & ~F.col("value").isin("", "\r")
    lines = lines.filter(F.col("quoted") | starts).withColumn("starts", starts.cast("long"))
    counts = lines.groupBy("file", "block").agg(F.sum("starts").alias("n"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("file", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    # A line that goes on with a record of an earlier block gets the number of that record.
    number = F.col("before") + F.sum("starts").over(Window.partitionBy("file", "block").orderBy("line")) - 1
    lines = lines.join(counts, ["file", "block"]).withColumn("position", number)

    alone = ~F.col("quoted") & ~F.col("opens")
    parts = F.array_sort(F.collect_list(F.struct("block", "line", "value")))
    joined = lines.filter(~alone).groupBy("file", "position").agg(F.array_join(parts["value"], "\n").alias("value"))
    records = lines.filter(alone).select("file", "position", "value").unionByName(joined)
    return records.select("file", "position", F.regexp_replace("value", r"\r\z", "").alias("record"))
