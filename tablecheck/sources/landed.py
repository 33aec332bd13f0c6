"""Landed delimited files as tables.

Files arrive as two tables: ``file_arrivals`` (one row per delivered file, with its
declared delimiter and size) and ``file_lines`` (one row per line, numbered from 1).  The
first line of a file is its header; the i-th field of a data line is the value of the
i-th header field of *that* file.  Columns are therefore never bound by position across
files with different headers.

``lines_from_files`` turns real files on any Hadoop file system into the same line table,
numbering lines exactly without funnelling a file through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecheck.functions.delimited import parse_fields

HEADER_LINE = 1

# Most files whose headers are broadcast to every task (one small array per file).
BROADCAST_MAX_FILES = 200_000


def parsed_lines(arrivals: DataFrame, lines: DataFrame) -> DataFrame:
    """(file_id, line_no, fields) with each line split by its file's declared delimiter."""
    delims = arrivals.select("file_id", "delimiter")
    joined = lines.join(delims, "file_id")
    return joined.select("file_id", "line_no", parse_fields(F.col("line"), F.col("delimiter")).alias("fields"))


def headers(parsed: DataFrame) -> DataFrame:
    """(file_id, header) where header is the array of the first line's field names."""
    return parsed.where(F.col("line_no") == HEADER_LINE).select("file_id", F.col("fields").alias("header"))


def header_columns(parsed: DataFrame) -> DataFrame:
    """(file_id, column_pos, column_name): one row per header field, positions from 1."""
    h = headers(parsed)
    return h.select("file_id", F.posexplode("header").alias("pos", "column_name")).select(
        "file_id", (F.col("pos") + 1).alias("column_pos"), "column_name"
    )


def few_files(arrivals: DataFrame, max_files: int = BROADCAST_MAX_FILES) -> bool:
    """Whether there are at most ``max_files`` arrivals (a count of the arrival records)."""
    return arrivals.select("file_id").limit(max_files + 1).count() <= max_files


def cells(arrivals: DataFrame, lines: DataFrame, broadcast_headers: bool | None = None) -> DataFrame:
    """(file_id, row_no, column_pos, column_name, value): one row per data cell.

    Missing trailing fields are NULL, extra fields are dropped; empty and quoted-empty
    fields are NULL.  Header-only and empty files give no rows.

    Headers (one row per file) are broadcast when the number of files is proven small, so
    data lines are bound to their header map-side and a file holding a large share of all
    lines is never gathered into one task; otherwise Spark joins on ``file_id``, with
    adaptive execution splitting a skewed file.
    """
    parsed = parsed_lines(arrivals, lines)
    h = headers(parsed)
    if broadcast_headers is None:
        broadcast_headers = few_files(arrivals)
    if broadcast_headers:
        h = F.broadcast(h)
    data = parsed.where(F.col("line_no") > HEADER_LINE)
    joined = data.join(h, "file_id")
    exploded = joined.select(
        "file_id",
        (F.col("line_no") - HEADER_LINE).cast("int").alias("row_no"),
        "fields",
        F.posexplode("header").alias("pos", "column_name"),
    )
    return exploded.select(
        "file_id",
        "row_no",
        (F.col("pos") + 1).cast("int").alias("column_pos"),
        "column_name",
        F.get(F.col("fields"), F.col("pos")).alias("value"),
    )


def lines_from_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """(file_path, line_no, line) for text files, lines numbered from 1 in file order.

    Within a partition Spark reads a file split sequentially, so
    ``monotonically_increasing_id`` orders the lines of a split; a small per-split table of
    line counts gives each split's starting line number.  A huge file is thus numbered by
    many tasks, never by one.  Zero-byte files have no lines.
    """
    text = spark.read.option("recursiveFileLookup", "true").text(paths).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("seq"),
        F.col("value").alias("line"),
    )
    splits = text.groupBy("file_path", "block_start").agg(F.count(F.lit(1)).alias("n"), F.min("seq").alias("first_seq"))
    w = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("before", F.coalesce(F.sum("n").over(w), F.lit(0)))
    numbered = text.join(F.broadcast(splits.select("file_path", "block_start", "first_seq", "before")), ["file_path", "block_start"])
    return numbered.select(
        "file_path",
        (F.col("before") + (F.col("seq") - F.col("first_seq")) + 1).cast("int").alias("line_no"),
        "line",
    )
