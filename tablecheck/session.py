"""Session-level helpers: the shared work folder, run ids and file-system probes.

Every durable intermediate (staged repairs, journals, quarantine folders, streaming
checkpoints) lives under the folder the cluster names in ``spark.checkpoint.dir``.  That
folder is shared by all executors, so nothing here depends on a machine-local disk.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import tempfile
import uuid

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

WORK_SUBDIR = "tablecheck"


def _conf_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """Root of all durable scratch data for this library.

    Reads ``spark.checkpoint.dir``.  Only a local-mode session without that setting gets a
    fresh private folder (the case of unit tests); a cluster session must name a shared one.
    """
    root = _conf_checkpoint_dir(spark)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="tablecheck-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/") + "/" + WORK_SUBDIR


def new_run_id() -> str:
    """A run id that sorts by start time and is unique across drivers."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:12]}"


def run_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of one job; a new run id gives a new, empty folder."""
    return f"{work_root(spark)}/{job}/{run_id or new_run_id()}"


def small_table(spark: SparkSession, rows: list[tuple], schema: StructType) -> DataFrame:
    """A few rows as a table that the plan itself holds, so that no task has to unpack them."""
    types = to_arrow_schema(schema)
    columns = [pa.array([row[k] for row in rows], f.type) for k, f in enumerate(types)]
    return spark.createDataFrame(pa.table(columns, schema=types), schema)


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system's name in front, and without a slash at the end."""
    fs, hpath = _fs_and_path(spark, path)
    return fs.makeQualified(hpath).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder unless it exists."""
    fs, hpath = _fs_and_path(spark, path)
    fs.mkdirs(hpath)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly under ``folder`` (empty when it does not exist)."""
    fs, hpath = _fs_and_path(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file, replacing an older one."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def create_file(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file unless it exists; returns whether this call made it."""
    fs, hpath = _fs_and_path(spark, path)
    try:
        out = fs.create(hpath, False)
    except Py4JJavaError:
        if fs.exists(hpath):
            return False
        raise
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return True


def path_state(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and times of all files at ``path``; differs after any change."""
    fs, hpath = _fs_and_path(spark, path)
    found, files = [], fs.listFiles(hpath, True)
    while files.hasNext():
        st = files.next()
        found.append(f"{st.getPath().getName()} {st.getLen()} {st.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
        return bytes(data).decode("utf-8")
    finally:
        stream.close()
