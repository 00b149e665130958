"""Spreadsheet exports: all-text CSV files whose rows are numbered in file order.

A record may span lines, as notes hold line breaks, so a file can't simply be cut
at any line.  Here it is read as lines, in blocks and in parallel.  A line starts a
record if the quotes before it are even in number.  Quotes and record starts are
summed per block first, so each block knows both for the blocks before it, and no
task reads a whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.schemas import all_text_schema

SHEET_COLUMNS = ("property_code", "note", "flag")


def records(lines: DataFrame) -> DataFrame:
    """The records of CSV files, numbered from 0 per file.

    ``lines`` has ``file``, ``block`` (rising within the file), ``at`` (rising
    within the block) and ``line``.  Output: file, record_no, record.
    """
    quotes = F.regexp_count("line", F.lit('"'))
    within = Window.partitionBy("file", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    counted = lines.withColumn("before", F.coalesce(F.sum(quotes).over(within), F.lit(0)))
    # a record starts where quotes are even, so where those within the block are as even as those before it
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.sum(quotes).alias("quotes")).select(
        "file", "block", (F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2).alias("odd")
    )
    starts = counted.join(blocks, ["file", "block"]).withColumn("start", ((F.col("before") + F.col("odd")) % 2 == 0).cast("long"))
    numbers = starts.groupBy("file", "block").agg(F.sum("start").alias("starts")).select(
        "file", "block", F.coalesce(F.sum("starts").over(earlier), F.lit(0)).alias("first")
    )
    so_far = Window.partitionBy("file", "block").orderBy("at")
    numbered = starts.withColumn("nth", F.sum("start").over(so_far)).join(numbers, ["file", "block"])
    parts = F.array_sort(F.collect_list(F.struct("block", "at", "line")))
    return (
        numbered.groupBy("file", (F.col("first") + F.col("nth") - 1).alias("record_no"))
        .agg(F.array_join(F.transform(parts, lambda part: part["line"]), "\n").alias("record"))
    )


def read_sheet_export(
    spark: SparkSession, path: str, columns: tuple[str, ...] = SHEET_COLUMNS
) -> DataFrame:
    """Read exported sheet files as text, numbering rows per file.

    The header line of each file gives no row; the first data row has
    ``row_no`` 1.  Output: row_no and the named columns, all text.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), F.regexp_replace("value", "\r$", "").alias("line"),
    )
    options = {"quote": '"', "escape": '"', "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    row = F.from_csv("record", all_text_schema(columns).simpleString()[len("struct<"):-1].replace(":", " "), options)
    return records(lines).where("record_no > 0").select(F.col("record_no").alias("row_no"), row.alias("row")).select(
        "row_no", "row.*"
    )
