"""Reports over the output tables of a rule-suite run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecheck.functions.metrics import (
    FAIL,
    PARTIAL,
    PASS,
    as_threshold,
    rank_to_verdict,
    verdict_literal,
    verdict_monotone,
    verdict_rank,
)
from tablecheck.sources.control import load_dataset_config, load_rules


def verdict_policy_compare(results: DataFrame) -> DataFrame:
    """Each result graded under the literal rule and the monotone rule, and whether they differ."""
    t = as_threshold(F.col("threshold"))
    e, n = F.col("error_count"), F.col("total_count")
    lit_v = verdict_literal(e, n, t)
    mono_v = verdict_monotone(e, n, t)
    return results.select(
        "rule_key",
        "error_count",
        "total_count",
        "threshold",
        lit_v.alias("verdict_literal"),
        mono_v.alias("verdict_monotone"),
        (lit_v != mono_v).alias("differs"),
    )


def suite_summary(results: DataFrame, rules: DataFrame, dataset_config: DataFrame) -> DataFrame:
    """Per rule feed (config_key): rules, passed, partially passed, failed and errored."""
    r = load_rules(rules).select("rule_key", "config_key")
    res = results.select("rule_key", "verdict")
    cfg = load_dataset_config(dataset_config).select("config_key", "source_system").dropDuplicates(["config_key"])
    joined = r.join(res, "rule_key", "left")
    agg = joined.groupBy("config_key").agg(
        F.count(F.lit(1)).alias("rules"),
        F.count_if(F.col("verdict") == PASS).alias("passed"),
        F.count_if(F.col("verdict") == PARTIAL).alias("partially_passed"),
        F.count_if(F.col("verdict") == FAIL).alias("failed"),
        F.count_if(F.col("verdict").isNull()).alias("errored"),
    )
    return agg.join(cfg, "config_key", "left").select(
        "config_key", "source_system",
        *[F.col(c).cast("bigint").alias(c) for c in ("rules", "passed", "partially_passed", "failed", "errored")],
    )


def table_health_scorecard(results: DataFrame, rules: DataFrame) -> DataFrame:
    """Per table named by the rules: rules, errored, worst verdict and highest error ratio."""
    r = load_rules(rules).select("rule_key", "table_name")
    res = results.select("rule_key", "verdict", "error_ratio")
    joined = r.join(res, "rule_key", "left")
    agg = joined.groupBy("table_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("rules"),
        F.count_if(F.col("verdict").isNull()).cast("bigint").alias("errored"),
        F.max(verdict_rank(F.col("verdict"))).alias("worst_rank"),
        F.max("error_ratio").alias("max_error_ratio"),
    )
    return agg.select("table_name", "rules", "errored", rank_to_verdict(F.col("worst_rank")).alias("worst_verdict"), "max_error_ratio")
