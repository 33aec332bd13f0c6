"""Delimited files on storage (any Hadoop file system).

* ``read_delimited`` - one file or one group of files that share a header, all values as
  text, with the delimiter and header as options.
* ``files_below`` - every file below a folder, with its size, from the file-system listing
  alone, so zero-byte files (which no scan returns) are told apart from missing ones.
* ``landed_from_storage`` - the arrival records and numbered lines of files on storage, in
  the shape the file job checks (``operators.files.FileCheck``).  Each file keeps its own
  header, so files with different headers are never bound by position.
"""

from __future__ import annotations

import datetime as _dt
import posixpath

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecheck.session import full_path
from tablecheck.sources.landed import lines_from_files

ARRIVAL_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("dir_path", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("byte_size", T.LongType()),
        T.StructField("delimiter", T.StringType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("file_path", T.StringType()),
    ]
)


def read_delimited(spark: SparkSession, paths: str | list[str], delimiter: str = ",", header: bool = True) -> DataFrame:
    """Files sharing one header as an all-string DataFrame (no type inference)."""
    return (
        spark.read.option("sep", delimiter)
        .option("header", str(header).lower())
        .option("inferSchema", "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(paths)
    )


def _same_path(path: Column) -> Column:
    """Local paths are spelled 'file:/x' by some readers and 'file:///x' by others."""
    return F.regexp_replace(path, "^file:/+", "file:/")


def files_below(spark: SparkSession, folder: str) -> DataFrame:
    """(file_id, dir_path, file_name, byte_size) for every file below ``folder``.

    ``file_id`` is the file's full path as ``lines_below`` gives it; ``dir_path`` begins at
    ``folder`` and begins and ends with a slash.  Spark lists the folders; no file is opened.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    filled = reader.select(_same_path(F.col("_metadata.file_path")).alias("file_id"), "length")
    paths = pa.table({"path": pa.array(reader.inputFiles(), pa.string())})
    found = spark.createDataFrame(paths).select(_same_path(F.col("path")).alias("file_id"))
    # '+' stands for itself in a path.
    plain = F.url_decode(F.replace("file_id", F.lit("+"), F.lit("%2B")))
    root = _same_path(F.lit(full_path(spark, folder)))
    inside = F.substring(plain, F.length(root) + 1, F.length(plain))
    return found.join(filled, "file_id", "left").select(
        "file_id",
        F.regexp_extract(inside, "^(.*/)", 1).alias("dir_path"),
        F.regexp_extract(inside, "([^/]*)$", 1).alias("file_name"),
        F.coalesce("length", F.lit(0).cast("bigint")).alias("byte_size"),
    )


def lines_below(spark: SparkSession, folder: str) -> DataFrame:
    """(file_id, line_no, line) for every line of the files below ``folder``."""
    lines = lines_from_files(spark, folder)
    return lines.select(_same_path(F.col("file_path")).alias("file_id"), "line_no", "line")


def _status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    st = fs.getFileStatus(hpath)
    return st.getPath().toString(), int(st.getLen()), int(st.getModificationTime())


def landed_from_storage(
    spark: SparkSession,
    paths: list[str],
    delimiters: dict[str, str] | None = None,
    default_delimiter: str = ",",
) -> tuple[DataFrame, DataFrame, list[str]]:
    """(arrivals, lines, missing paths) for the given file paths.

    ``delimiters`` maps a file name to its declared delimiter.  ``file_id`` is the position
    of the path in ``paths`` (from 1).  Paths that do not exist are returned as missing.
    """
    delimiters = dict(delimiters or {})
    rows, missing = [], []
    for i, p in enumerate(paths, start=1):
        st = _status(spark, p)
        if st is None:
            missing.append(p)
            continue
        full, size, mtime = st
        name = posixpath.basename(p.rstrip("/"))
        rows.append(
            (
                i,
                posixpath.dirname(p.rstrip("/")) + "/",
                name,
                size,
                delimiters.get(name, default_delimiter),
                _dt.datetime.fromtimestamp(mtime / 1000, _dt.timezone.utc).replace(tzinfo=None),
                full,
            )
        )
    arrivals = spark.createDataFrame(rows, ARRIVAL_SCHEMA)
    non_empty = [r[6] for r in rows if r[3] > 0]
    if non_empty:
        ids = F.broadcast(arrivals.select(_same_path(F.col("file_path")).alias("p"), "file_id"))
        lines = lines_from_files(spark, non_empty)
        lines = lines.join(ids, _same_path(lines["file_path"]) == ids["p"]).select("file_id", "line_no", "line")
    else:
        lines = spark.createDataFrame([], "file_id bigint, line_no int, line string")
    return arrivals.drop("file_path"), lines, missing
