"""Alerts on a rule suite while it runs.

The suite appends each step's results as soon as they are known.  A stream reads that table and
raises an alert for every rule above its threshold; its checkpoint and sink keep each alert to
one row, also when the reader or the suite is stopped and started again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablecheck.functions.metrics import above_threshold, as_threshold
from tablecheck.session import make_folder
from tablecheck.sinks.tables import RESULT_SCHEMA

ALERT_COLUMNS = ["run_id", "rule_key", "rule_type", "table_name", "column_name", "total_count", "error_count", "error_ratio", "threshold"]


def watch_results(spark: SparkSession, results: str, folder: str, every: str = "1 second") -> StreamingQuery:
    """Start to alert on result rows that arrive in the table at ``results``."""
    make_folder(spark, results)
    rows = spark.readStream.schema(RESULT_SCHEMA).parquet(results)
    above = above_threshold(F.col("error_count"), F.col("total_count"), as_threshold(F.col("threshold")))
    alerts = rows.where(above).select(*ALERT_COLUMNS, F.current_timestamp().alias("alerted_at"))
    writer = alerts.writeStream.format("parquet").option("path", f"{folder}/alerts").option("checkpointLocation", f"{folder}/checkpoint")
    return writer.trigger(processingTime=every).start()


def raised_alerts(spark: SparkSession, folder: str) -> DataFrame:
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RESULT_SCHEMA if f.name in ALERT_COLUMNS)
    make_folder(spark, f"{folder}/alerts")
    return spark.read.schema(f"{schema}, alerted_at timestamp").parquet(f"{folder}/alerts")
