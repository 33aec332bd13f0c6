"""Approximate jobs: cheap profiles and estimates for very large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.functions.metrics import error_ratio, verdict
from tablecheck.jobs.common import rules_of, source
from tablecheck.operators import approx, checks
from tablecheck.operators.profile import union_all
from tablecheck.operators.repair import null_fill
from tablecheck.plans.rules import DUPLICATE, NULL_CHECK, NULL_REPAIR
from tablecheck.plans.suite import metric_frames

SAMPLE_SEED = 17


def approx_distinct_per_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct non-NULL values of every column of the transaction feed."""
    return approx.approx_distinct(source(spark, data_dir).read("account_txns"))


def approx_orphan_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction-to-account errors.  Counted exactly: a join of keys counted beforehand is
    cheaper than an estimate."""
    src = source(spark, data_dir)
    counts = checks.membership_metrics(src.read("account_txns"), "account_id", src.read("accounts"), "account_id")
    return counts.select(
        F.col("total_count").cast("bigint"),
        F.col("null_count").cast("bigint"),
        F.col("orphan_count").cast("bigint").alias("approx_orphan_count"),
        error_ratio(F.col("null_count") + F.col("orphan_count"), F.col("total_count")).alias("error_ratio"),
    )


def approx_rule_error_ratios(
    spark: SparkSession, data_dir: str, sample_rows: int = approx.SAMPLE_ROWS_FOR_BOUND
) -> DataFrame:
    """Every runnable rule's error ratio estimated on Bernoulli samples of about ``sample_rows``
    rows (tables of no more rows are read whole), graded like the suite.  Duplicates are always
    counted in whole tables, as a sample separates them.  Repairs are applied in rule order as
    lazy fills, so later rules see them without anything being written."""
    src = source(spark, data_dir)
    rules = rules_of(spark, data_dir)
    versions: dict[str, DataFrame] = {}
    fractions: dict[str, float] = {}

    def version(name: str) -> DataFrame:
        if name not in versions:
            versions[name] = src.read(name)
            fractions[name] = approx.sample_fraction(versions[name].count(), sample_rows)
        return versions[name]

    samples: dict[int, DataFrame] = {}

    def sampled(name: str) -> DataFrame:
        # One sample per table version, so that rules on it share one scan.
        df = version(name)
        if fractions[name] >= 1.0:
            return df
        if id(df) not in samples:
            samples[id(df)] = df.sample(fraction=fractions[name], seed=SAMPLE_SEED)
        return samples[id(df)]

    graded = []
    seen: dict[int, tuple[DataFrame, DataFrame | None]] = {}
    thresholds = []
    for r in rules:
        if not r.runnable:
            continue
        version(r.table_name)
        if r.rule_type in (NULL_CHECK, NULL_REPAIR):
            seen[r.rule_key] = (sampled(r.table_name), None)
        elif r.rule_type == DUPLICATE:
            seen[r.rule_key] = (version(r.table_name), None)
        else:
            seen[r.rule_key] = (sampled(r.table_name), version(r.reference_table))
        graded.append(r)
        thresholds.append((r.rule_key, r.threshold))
        if r.rule_type == NULL_REPAIR:
            versions[r.table_name] = null_fill(version(r.table_name), r.check_column, r.fill_text)
    parts = metric_frames(graded, seen)
    if not parts:
        return spark.createDataFrame([], "rule_key int, approx_error_ratio double, verdict string")
    t = spark.createDataFrame(thresholds, "rule_key int, threshold decimal(12,9)")
    m = union_all(parts).join(t, "rule_key")
    return m.select(
        "rule_key",
        error_ratio(F.col("error_count"), F.col("total_count")).alias("approx_error_ratio"),
        verdict(F.col("error_count"), F.col("total_count"), F.col("threshold"), "literal").alias("verdict"),
    )
