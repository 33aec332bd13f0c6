"""Whole-row duplicates and conflicting versions of a keyed feed.

Rows that are equal share their key, so keys are counted first, and only rows of repeated keys
are compared in full: grouped by *all* columns, where the partial aggregation collapses exact
replays before the shuffle, and NULL equals NULL and NaN equals NaN.  The distinct versions are
then grouped by the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecheck.operators import checks

COPIES = "copies"


def repeated_rows(df: DataFrame, key: str) -> DataFrame:
    """All rows whose key occurs more than once; those without a key may be copies too."""
    return checks.duplicate_rows(df, key).unionByName(df.where(df[key].isNull()))


def distinct_rows(df: DataFrame, key: str) -> DataFrame:
    """Each distinct full row of a repeated key with its number of copies."""
    df = repeated_rows(df, key)
    return df.groupBy(*[df[c] for c in df.columns]).agg(F.count(F.lit(1)).alias(COPIES))


def exact_duplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Each full row occurring two or more times, with ``copies``."""
    return distinct_rows(df, key).where(F.col(COPIES) >= 2)


def key_versions(df: DataFrame, key: str) -> DataFrame:
    """Per repeated key: rows and distinct versions."""
    return distinct_rows(df, key).groupBy(key).agg(
        F.sum(COPIES).cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("versions"),
    )


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """(key, rows, versions) for keys held by two or more rows."""
    return key_versions(df, key).where(F.col("rows") >= 2).select(key, "rows", "versions")


def conflicting_versions(df: DataFrame, key: str, loaded_at: str, value: str) -> DataFrame:
    """Keys delivered in two or more distinct versions, with load-time span and the value of
    the latest load (``max_by``; rows equal in key and load time are whole-row copies)."""
    d = distinct_rows(df, key)
    agg = d.groupBy(key).agg(
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.sum(COPIES).cast("bigint").alias("rows"),
        F.min(loaded_at).alias(f"first_{loaded_at}"),
        F.max(loaded_at).alias(f"last_{loaded_at}"),
        F.max_by(F.struct(F.col(value).alias("v")), F.col(loaded_at)).alias("latest"),
    )
    return agg.where(F.col("versions") >= 2).select(
        key, "versions", "rows", f"first_{loaded_at}", f"last_{loaded_at}", F.col("latest.v").alias(f"latest_{value}")
    )
