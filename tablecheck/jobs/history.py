"""Trends of the rule suite over its past runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecheck.functions import metrics
from tablecheck.jobs.common import source


def run_history(recorded: DataFrame) -> DataFrame:
    """Each recorded result with its ratio and verdict, and those of the rule's run before.

    Results that an old writer appended several times count once.  One rule's runs are
    numbered in one sorted partition, which holds one short row a run.
    """
    errors, total, threshold = F.col("error_count"), F.col("total_count"), F.col("threshold")
    graded = recorded.dropDuplicates(["rule_key", "run_key"]).select(
        "rule_key", "run_key", "recorded_at", "table_name", "column_name",
        metrics.error_ratio(errors, total).alias("error_ratio"),
        threshold.cast("double").alias("threshold"),
        metrics.verdict_literal(errors, total, threshold).alias("verdict"),
    )
    runs = Window.partitionBy("rule_key").orderBy("recorded_at", "run_key")
    return graded.select(
        "rule_key", "run_key", F.row_number().over(runs).cast("long").alias("run_no"),
        "recorded_at", "table_name", "column_name", "error_ratio", "threshold", "verdict",
        F.lag("error_ratio").over(runs).alias("previous_error_ratio"),
        F.lag("verdict").over(runs).alias("previous_verdict"),
    )


def rule_suite_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history of every rule in the recorded results."""
    return run_history(source(spark, data_dir).read("rule_run_results"))


#: Runs before a run that tell what is usual for its rule.
BASELINE_RUNS = 10
#: A ratio is a jump if it lies so many standard deviations above their mean.
DEVIATIONS = 3
#: Smaller differences are rounding.
TOLERANCE = 1e-9


def run_anomalies(recorded: DataFrame) -> DataFrame:
    """Each run with BASELINE_RUNS runs of its rule before it, and whether its ratio jumped.

    Results that an old writer appended several times count once, and runs on empty tables don't
    count.  One rule's runs are compared in one sorted partition, which holds one short row a run.
    """
    ratio = F.col("error_count") / F.col("total_count")
    runs = recorded.where("total_count > 0").dropDuplicates(["rule_key", "run_key"])
    runs = runs.select("rule_key", "run_key", "recorded_at", ratio.alias("error_ratio"))
    before = Window.partitionBy("rule_key").orderBy("recorded_at", "run_key").rowsBetween(-BASELINE_RUNS, -1)
    mean, spread = F.mean("error_ratio").over(before), F.stddev_pop("error_ratio").over(before)
    compared = runs.select(
        "*", F.count("*").over(before).alias("n"), mean.alias("baseline_mean"), (mean + DEVIATIONS * spread).alias("upper_limit")
    )
    return compared.where(F.col("n") == BASELINE_RUNS).select(
        "rule_key", "run_key", "recorded_at", "error_ratio", "baseline_mean", "upper_limit",
        (F.col("error_ratio") > F.col("upper_limit") + TOLERANCE).alias("is_anomaly"),
    )


def rule_run_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past suite runs in which a rule's error ratio jumped far above its recent runs."""
    return run_anomalies(source(spark, data_dir).read("rule_run_results"))
