"""Checks over many tables and columns in one job.

Each table contributes single-row (or few-row) aggregates; the parts are unioned so Spark
runs them as one job, and each table is scanned once per check family with only the
columns that family needs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecheck.functions.metrics import error_ratio
from tablecheck.operators import checks


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, total_count, null_count, null_ratio) for every column.

    One aggregate scan per table; the per-column counts are turned into rows with ``inline``.
    """
    parts = []
    for name, df in tables.items():
        cols = df.columns
        agg = checks.null_metrics(df, cols)
        rows = F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"nulls_{i}").alias("null_count"))
                for i, c in enumerate(cols)
            ]
        )
        parts.append(
            agg.select(F.lit(name).alias("table_name"), F.col("total_count"), F.inline(rows)).select(
                "table_name",
                "column_name",
                F.col("total_count").cast("bigint"),
                F.col("null_count").cast("bigint"),
                error_ratio(F.col("null_count"), F.col("total_count")).alias("null_ratio"),
            )
        )
    return union_all(parts)


def key_uniqueness(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Duplicate check of one key column per table: rows and distinct keys that repeat."""
    parts = []
    for name, (df, key) in tables.items():
        m = checks.duplicate_check(df, key)
        parts.append(
            m.select(
                F.lit(name).alias("table_name"),
                F.lit(key).alias("column_name"),
                "total_count",
                "error_count",
                "duplicate_keys",
                "error_ratio",
            )
        )
    return union_all(parts)


def link_integrity(links: list[tuple[str, DataFrame, str, str, DataFrame, str]]) -> DataFrame:
    """Referential checks for (child_table, child_df, child_column, parent_table, parent_df,
    parent_column) links, separating NULL references from unknown ones.

    Links from one child DataFrame whose parents are proven small share one scan of the
    child (``shared_scan_metrics``); a link to a large parent aggregates per key on its own.
    """
    labels = {}
    frames = {}
    shared: dict[int, list[int]] = {}
    small: dict[int, bool] = {}
    for i, (child, cdf, ccol, parent, pdf, pcol) in enumerate(links):
        labels[i] = [
            F.lit(child).alias("child_table"),
            F.lit(ccol).alias("child_column"),
            F.lit(parent).alias("parent_table"),
            F.lit(pcol).alias("parent_column"),
        ]
        if id(pdf) not in small:
            small[id(pdf)] = checks.is_small(pdf.select(pcol), checks.BROADCAST_MAX_KEYS)
        if small[id(pdf)]:
            shared.setdefault(id(cdf), []).append(i)
        else:
            frames[i] = checks.membership_metrics(cdf, ccol, pdf, pcol, ref_is_small=False)
    for idxs in shared.values():
        cdf = links[idxs[0]][1]
        cols = sorted({links[i][2] for i in idxs})
        agg = checks.shared_scan_metrics(cdf, cols, [(links[i][2], links[i][4], links[i][5]) for i in idxs])
        for j, i in enumerate(idxs):
            nulls, misses = F.col(f"nulls_{cols.index(links[i][2])}"), F.col(f"misses_{j}")
            frames[i] = agg.select(
                "total_count",
                nulls.alias("null_count"),
                (misses - nulls).alias("orphan_count"),
                misses.alias("error_count"),
                error_ratio(misses, F.col("total_count")).alias("error_ratio"),
            )
    parts = [
        frames[i].select(*labels[i], "total_count", "null_count", "orphan_count", "error_count", "error_ratio")
        for i in range(len(links))
    ]
    return union_all(parts)


def list_integrity(pairs: list[tuple[str, DataFrame, str, str, DataFrame, str]]) -> DataFrame:
    """Allowed-value checks for (table, df, column, list_table, list_df, list_column) pairs,
    with the number of distinct non-NULL bad values."""
    parts = []
    for name, df, col, list_name, ldf, lcol in pairs:
        m = checks.membership_metrics(df, col, ldf, lcol)
        parts.append(
            m.select(
                F.lit(name).alias("table_name"),
                F.lit(col).alias("column_name"),
                F.lit(list_name).alias("list_table"),
                "total_count",
                "error_count",
                "bad_values",
                "error_ratio",
            )
        )
    return union_all(parts)
