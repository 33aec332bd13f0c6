"""Checking landed files as their arrival records stream in.

Each micro-batch of arrivals is checked with the same plan as the batch file job
(``operators.files.FileCheck``) against the static line table and dictionary; the batch's
statuses and findings are written under its batch id, replacing an earlier attempt of the
same batch, so a restart never checks a file twice nor loses one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.operators import files
from tablecheck.session import path_exists
from tablecheck.streaming.feeds import _run_available


def track_file_checks(arrivals_stream: DataFrame, lines: DataFrame, dictionary: DataFrame, folder: str) -> None:
    def check(batch: DataFrame, batch_id: int) -> None:
        fc = files.FileCheck(batch, lines, dictionary)
        status = fc.file_status()
        status.write.mode("overwrite").parquet(f"{folder}/status/batch_id={batch_id}")
        written = batch.sparkSession.read.parquet(f"{folder}/status/batch_id={batch_id}")
        findings = files.landed_file_findings(fc, written)
        findings.write.mode("overwrite").parquet(f"{folder}/findings/batch_id={batch_id}")

    _run_available(arrivals_stream.sparkSession, arrivals_stream.writeStream.foreachBatch(check), f"{folder}/checkpoint")


def current_file_status(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{folder}/status"
    if not path_exists(spark, path):
        return spark.createDataFrame([], "file_id bigint, dir_path string, file_name string, status string, finding_count int, valid boolean")
    return spark.read.parquet(path).select("file_id", "dir_path", "file_name", "status", F.col("finding_count").cast("int"), "valid")
