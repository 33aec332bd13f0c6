"""Cascading removal of rows with broken references, to a fixpoint.

A row is kept only if every link from its table holds against *kept* parent rows (a
non-NULL value equal to a kept parent key).  The kept set is the largest set with that
property: rows are removed round after round until nothing changes.

Plan: each table is first aggregated on the columns that matter (its key and its link
columns), so a hot foreign key or repeated rows shrink before any join.  Tables are visited
parents-first; on an acyclic link graph one pass reaches the fixpoint and a second pass only
confirms it, on a cyclic one rounds repeat until the kept counts stop changing.  The kept key
sets of each round are checkpointed to the shared checkpoint folder, which cuts the lineage
between rounds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

N = "__tc_rows"


@dataclass(frozen=True)
class Link:
    child: str
    column: str
    parent: str
    parent_column: str


def _order(tables: list[str], links: list[Link]) -> list[str]:
    """Parents before children where possible (Kahn's order; cycles keep input order)."""
    deps = {t: {l.parent for l in links if l.child == t and l.parent != t} for t in tables}
    out: list[str] = []
    while len(out) < len(tables):
        ready = [t for t in tables if t not in out and deps[t] <= set(out)]
        if not ready:
            ready = [t for t in tables if t not in out][:1]
        out.extend(ready)
    return out


def cascade_orphans(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    links: list[Link],
    always_kept: set[str],
) -> DataFrame:
    """(table_name, total_rows, direct_removed, cascade_removed, kept_rows) per table."""
    order = _order(list(tables), links)
    key_cols = {l.parent: set() for l in links}
    for l in links:
        key_cols[l.parent].add(l.parent_column)
    # Per table: counts grouped by every column that links or is referenced.
    grouped: dict[str, DataFrame] = {}
    for t in order:
        cols = sorted({l.column for l in links if l.child == t} | key_cols.get(t, set()))
        df = tables[t]
        grouped[t] = (df.groupBy(*[df[c] for c in cols]).agg(F.count(F.lit(1)).alias(N)) if cols else df.agg(F.count(F.lit(1)).alias(N))).checkpoint()

    def keys(df: DataFrame, col: str) -> DataFrame:
        return df.where(F.col(col).isNotNull()).select(F.col(col).alias("__k")).distinct()

    def passing(df: DataFrame, t: str, parent_keys: dict[tuple[str, str], DataFrame]) -> DataFrame:
        out = df
        for l in links:
            if l.child != t:
                continue
            pk = parent_keys[(l.parent, l.parent_column)]
            out = out.join(pk, out[l.column] == pk["__k"], "left_semi")
        return out

    full_keys = {(l.parent, l.parent_column): keys(grouped[l.parent], l.parent_column) for l in links}
    direct_ok = {t: passing(grouped[t], t, full_keys) for t in order}

    kept: dict[str, DataFrame] = {t: grouped[t] for t in order}
    counts: dict[str, int] = {}
    changed = True
    while changed:
        changed = False
        for t in order:
            if t in always_kept:
                continue
            parent_keys = {(l.parent, l.parent_column): keys(kept[l.parent], l.parent_column) for l in links if l.child == t}
            new = passing(kept[t], t, parent_keys).checkpoint()
            n = new.agg(F.coalesce(F.sum(N), F.lit(0))).first()[0]
            if counts.get(t) != n:
                changed = True
            counts[t] = n
            kept[t] = new

    rows = []
    for t in order:
        total = grouped[t].agg(F.coalesce(F.sum(N), F.lit(0))).first()[0]
        if t in always_kept:
            rows.append((t, total, 0, 0, total))
            continue
        ok = direct_ok[t].agg(F.coalesce(F.sum(N), F.lit(0))).first()[0]
        direct = total - ok
        kept_n = counts[t]
        rows.append((t, total, direct, total - direct - kept_n, kept_n))
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("total_rows", T.LongType()),
            T.StructField("direct_removed", T.LongType()),
            T.StructField("cascade_removed", T.LongType()),
            T.StructField("kept_rows", T.LongType()),
        ]
    )
    return spark.createDataFrame(rows, schema)
