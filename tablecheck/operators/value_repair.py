"""Repairs other than filling NULLs: values spelled unlike the allowed ones, repeated keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecheck.operators.checks import BROADCAST_MAX_KEYS, KEY, N, is_small, key_counts, reference_keys, REF


@dataclass
class ListRepair:
    """A table with one column's near misses set to allowed values, and what that changed."""

    table: DataFrame
    total_count: int
    errors_before: int
    repaired_count: int


def _plain(value: Column) -> Column:
    return F.lower(F.trim(value))


def to_listed_values(df: DataFrame, column: str, ref: DataFrame, ref_column: str) -> ListRepair:
    """Set values that differ from just one allowed value in case or outer spaces to that value.

    Only text is changed.  The column's different values are counted first and compared with the
    list; the table itself is only joined with the few values that change.
    """
    allowed = reference_keys(ref, ref_column, df.schema[column].dataType)
    alike = allowed.groupBy(_plain(F.col(REF).cast("string")).alias("plain")).agg(F.min(REF).alias("new"), F.count("*").alias("n_alike"))
    counts = key_counts(df, df[column])
    found = counts.join(allowed, counts[KEY] == allowed[REF], "left").withColumn("wrong", F.col(REF).isNull()).drop(REF)
    found = found.join(alike.where("n_alike = 1"), F.col("wrong") & (_plain(F.col(KEY).cast("string")) == F.col("plain")), "left")
    if not isinstance(df.schema[column].dataType, T.StringType):
        found = found.withColumn("new", F.lit(None).cast(df.schema[column].dataType))
    found = found.select(KEY, N, "wrong", "new").checkpoint()
    sums = found.agg(
        F.coalesce(F.sum(N), F.lit(0)).alias("total"),
        F.coalesce(F.sum(F.when(F.col("wrong"), F.col(N))), F.lit(0)).alias("errors"),
        F.coalesce(F.sum(F.when(F.col("new").isNotNull(), F.col(N))), F.lit(0)).alias("repaired"),
    ).first()
    table = df
    if sums["repaired"]:
        changed = found.where("new is not null").select(KEY, "new")
        changed = F.broadcast(changed) if is_small(changed, BROADCAST_MAX_KEYS) else changed
        joined = df.join(changed, df[column] == changed[KEY], "left")
        table = joined.select(*[F.coalesce("new", df[c]).alias(c) if c == column else df[c] for c in df.columns])
    return ListRepair(table, sums["total"], sums["errors"], sums["repaired"])


def newest_versions(df: DataFrame, key: str, loaded_at: str) -> tuple[DataFrame, DataFrame]:
    """(newest, superseded): one row per key, that with the largest ``loaded_at``, and every other
    different row once.  Rows equal in both are copies.  Rows without a key stay as they are.

    Keys are counted first.  Only rows of repeated keys are grouped, and those of a hot key are
    merged before any shuffle; while repeated keys are few, all other rows stay where they are.
    """
    repeated = key_counts(df.where(df[key].isNotNull()), df[key]).where(F.col(N) > 1).select(KEY).checkpoint()
    few = is_small(repeated, BROADCAST_MAX_KEYS)
    repeated = F.broadcast(repeated) if few else repeated
    same = df[key] == repeated[KEY]
    again = df.join(repeated, same, "left_semi") if few else df.where(df[key].isNotNull())
    single = df.join(repeated, same, "left_anti") if few else df.where(df[key].isNull())
    row = F.struct(*[again[c] for c in df.columns]).alias("row")
    newest = again.groupBy(key).agg(F.max_by(row, F.col(loaded_at)).alias("row")).select("row.*")
    last = again.groupBy(key).agg(F.max(loaded_at).alias("last"))
    older = again.distinct().join(last.withColumnRenamed(key, KEY), F.col(key) == F.col(KEY)).where(F.col(loaded_at) < F.col("last"))
    return single.unionByName(newest), older.select(*df.columns)
