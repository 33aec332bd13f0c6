"""Shared plumbing of the job functions: sources over a data folder and run folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.plans.rules import Rule, plan_rules
from tablecheck.plans.suite import SuiteRun, run_suite
from tablecheck.session import run_folder
from tablecheck.sources.tables import ParquetFolderSource


def source(spark: SparkSession, data_dir: str) -> ParquetFolderSource:
    return ParquetFolderSource(spark, data_dir)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return source(spark, data_dir).read(name)


def rules_of(spark: SparkSession, data_dir: str) -> list[Rule]:
    src = source(spark, data_dir)
    return plan_rules(spark, src, src.read("dq_rules"), src.read("dataset_config"))


def rule(spark: SparkSession, data_dir: str, rule_key: int) -> Rule:
    return next(r for r in rules_of(spark, data_dir) if r.rule_key == rule_key)


def suite_run(spark: SparkSession, data_dir: str, job: str = "rule_suite", **kwargs) -> SuiteRun:
    """A complete rule-suite run over the tables of ``data_dir`` in a fresh run folder."""
    src = source(spark, data_dir)
    return run_suite(spark, src, src.read("dq_rules"), src.read("dataset_config"), run_folder(spark, job), **kwargs)


def one_row_metrics(df: DataFrame, table_name: str, column_name: str) -> DataFrame:
    return df.select(
        F.lit(table_name).alias("table_name"),
        F.lit(column_name).alias("column_name"),
        F.col("total_count").cast("bigint"),
        F.col("error_count").cast("bigint"),
        F.col("error_ratio").cast("double"),
    )
