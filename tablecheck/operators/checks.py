"""The four row checks: NULL, duplicate key, allowed value and referential integrity.

Each check has a *metric* form (one row of counts) and a *failing rows* form (a lazy subset
of the input with its schema unchanged).

Scale notes
-----------
* Metrics never join the checked table back to itself.  Duplicate and membership metrics
  first count rows per key (``groupBy(key).count()``): the partial aggregation runs before
  the shuffle, so a hot key that holds a third of all rows leaves each map task as one row.
* A reference side (value list or parent keys) is broadcast only when a count proves it
  small (``BROADCAST_MAX_KEYS``); the checked table is then probed map-side with no
  shuffle.  Otherwise the distinct child keys are joined with the distinct parent keys,
  both already aggregated, so neither side of that join is skewed.
* Failing rows of a duplicate or membership check are found by first computing the failing
  keys with their row counts; when they are few they are broadcast and the big table is
  filtered map-side with no shuffle at all, otherwise hot keys are broadcast and only rows
  of ordinary keys are shuffled (``semi_join_by_counted_keys``).
* NULL semantics: a NULL key is never a duplicate, and is always a membership violation,
  even when the reference holds a NULL (plain equality never matches NULL).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecheck.functions.metrics import error_ratio

# Largest number of reference keys that is broadcast to every task.  Eight-byte keys
# give at most a few tens of MB per executor.
BROADCAST_MAX_KEYS = 2_000_000

# Keys holding more rows than this are "hot": they are broadcast rather than shuffled when
# failing rows are selected, so no task receives a key's whole group.
HOT_KEY_ROWS = 1_000_000

KEY = "__tc_key"
REF = "__tc_ref"
N = "__tc_rows"
HIT = "__tc_hit"


def _col(df: DataFrame, name: str) -> Column:
    return df[name]


def column_type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


# --------------------------------------------------------------------------- NULL check


def null_metrics(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row: ``total_count`` and ``nulls_<i>`` for each column, from a single scan."""
    aggs = [F.count(F.lit(1)).alias("total_count")]
    for i, c in enumerate(columns):
        aggs.append(F.count_if(_col(df, c).isNull()).alias(f"nulls_{i}"))
    return df.agg(*aggs)


def shared_scan_metrics(df: DataFrame, null_columns: list[str], probes: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """One row from a single scan of ``df``: ``total_count``, ``nulls_<i>`` per NULL column
    and ``misses_<j>`` per probe.

    A probe ``(column, ref, ref_column)`` counts rows whose value is NULL or equals no
    reference value, as ``membership_metrics`` does.  Every ``ref`` must already be proven
    small: its distinct keys are broadcast, and each probe is a map-side left join against
    distinct keys, so no row is repeated and all probes run in the same stage as the NULL
    counts.  Many rules on one large table thus cost one scan instead of one scan each.
    """
    keep = sorted(set(null_columns) | {c for c, _, _ in probes})
    scan = df.select(*[_col(df, c).alias(f"__tc_c{i}") for i, c in enumerate(keep)])
    alias = {c: f"__tc_c{i}" for i, c in enumerate(keep)}
    for j, (column, ref, ref_column) in enumerate(probes):
        keys = reference_keys(ref, ref_column, column_type(df, column))
        keys = keys.select(F.col(REF).alias(f"{REF}_{j}"), F.lit(True).alias(f"{HIT}_{j}"))
        scan = scan.join(F.broadcast(keys), F.col(alias[column]) == F.col(f"{REF}_{j}"), "left")
    aggs = [F.count(F.lit(1)).alias("total_count")]
    aggs += [F.count_if(F.col(alias[c]).isNull()).alias(f"nulls_{i}") for i, c in enumerate(null_columns)]
    aggs += [F.count_if(F.col(f"{HIT}_{j}").isNull()).alias(f"misses_{j}") for j in range(len(probes))]
    return scan.agg(*aggs)


RULE = "__tc_rule"


def shared_failing_rows(df: DataFrame, null_rules: list[tuple[int, str]], probes: list[tuple[int, str, DataFrame, str]]) -> DataFrame:
    """(``__tc_rule``, every column of ``df``): each row once per listed rule it fails, from
    a single scan of ``df``.

    ``null_rules`` are (rule key, column) pairs; ``probes`` are (rule key, column, ref,
    ref_column) membership rules whose references are proven small.  As in
    ``shared_scan_metrics`` the references are broadcast as distinct keys, so rows are
    neither repeated nor shuffled; a row failing several rules is emitted once per rule.
    """
    scan = df
    flags = [F.when(_col(df, c).isNull(), F.lit(k)) for k, c in null_rules]
    for j, (k, column, ref, ref_column) in enumerate(probes):
        keys = reference_keys(ref, ref_column, column_type(df, column))
        keys = keys.select(F.col(REF).alias(f"{REF}_{j}"), F.lit(True).alias(f"{HIT}_{j}"))
        scan = scan.join(F.broadcast(keys), _col(df, column) == F.col(f"{REF}_{j}"), "left")
        flags.append(F.when(F.col(f"{HIT}_{j}").isNull(), F.lit(k)))
    return scan.select(F.explode(F.array_compact(F.array(*flags))).alias(RULE), *[_col(df, c) for c in df.columns])


def null_check(df: DataFrame, column: str) -> DataFrame:
    """One row: total_count, error_count (NULL cells only; '' and NaN are values), error_ratio."""
    m = null_metrics(df, [column])
    return m.select(
        F.col("total_count"),
        F.col("nulls_0").alias("error_count"),
        error_ratio(F.col("nulls_0"), F.col("total_count")).alias("error_ratio"),
    )


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows whose column is NULL, unchanged."""
    return df.where(_col(df, column).isNull())


# ------------------------------------------------------------------- duplicate check


def key_counts(df: DataFrame, key: Column) -> DataFrame:
    """(``__tc_key``, ``__tc_rows``) per distinct key value, NULL included as its own group."""
    return df.groupBy(key.alias(KEY)).agg(F.count(F.lit(1)).alias(N))


def duplicate_metrics_from_counts(counts: DataFrame) -> DataFrame:
    """total_count, error_count (every member of a repeated non-NULL key), duplicate_keys."""
    repeated = F.col(KEY).isNotNull() & (F.col(N) > 1)
    return counts.agg(
        F.coalesce(F.sum(N), F.lit(0)).cast("bigint").alias("total_count"),
        F.coalesce(F.sum(F.when(repeated, F.col(N))), F.lit(0)).cast("bigint").alias("error_count"),
        F.count_if(repeated).cast("bigint").alias("duplicate_keys"),
    )


def duplicate_check(df: DataFrame, column: str, key: Column | None = None) -> DataFrame:
    """One row: total_count, error_count, duplicate_keys, error_ratio.

    ``key`` overrides the compared value (e.g. a normalized form of the column).
    """
    k = key if key is not None else _col(df, column)
    m = duplicate_metrics_from_counts(key_counts(df, k))
    return m.withColumn("error_ratio", error_ratio(F.col("error_count"), F.col("total_count")))


def duplicate_keys(df: DataFrame, column: str, key: Column | None = None) -> DataFrame:
    """(key, rows) for each non-NULL key held by two or more rows."""
    k = key if key is not None else _col(df, column)
    return (
        key_counts(df, k)
        .where(F.col(KEY).isNotNull() & (F.col(N) > 1))
        .select(F.col(KEY).alias(column), F.col(N).alias("rows"))
    )


def semi_join_by_counted_keys(
    df: DataFrame,
    column: str,
    keys: DataFrame,
    max_broadcast: int = BROADCAST_MAX_KEYS,
    hot_rows: int = HOT_KEY_ROWS,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Rows of ``df`` whose ``column`` is among ``keys`` (``__tc_key``, ``__tc_rows``).

    ``keys`` is written to the checkpoint folder once.  When it is small it is broadcast
    and ``df`` is filtered map-side.  Otherwise the keys are split by their row counts:
    hot keys (more than ``hot_rows`` rows; there are at most rows / ``hot_rows`` of them)
    are broadcast, and only the remaining rows, none of whose keys is large, are shuffled
    to the semi join.  The two parts are disjoint, so repeats are kept exactly.

    ``counts`` has the same columns for all keys of ``df``, where keys that aren't asked for
    may be hot too: their rows are dropped before the shuffle.
    """
    keys = keys.checkpoint()
    c = _col(df, column)
    if is_small(keys, max_broadcast):
        return df.join(F.broadcast(keys.select(KEY)), c == F.col(KEY), "left_semi")
    hot = keys.where(F.col(N) > hot_rows).select(KEY)
    cool = keys.where(F.col(N) <= hot_rows).select(KEY)
    hot_b = F.broadcast(hot)
    hot_rows_df = df.join(hot_b, c == hot_b[KEY], "left_semi")
    all_hot = hot if counts is None else counts.where(F.col(N) > hot_rows).select(KEY)
    rest = df.join(F.broadcast(all_hot.withColumnRenamed(KEY, "__tc_hot")), c == F.col("__tc_hot"), "left_anti")
    return hot_rows_df.unionByName(rest.join(cool, rest[column] == cool[KEY], "left_semi"))


def duplicate_rows(df: DataFrame, column: str, max_broadcast: int = BROADCAST_MAX_KEYS) -> DataFrame:
    """Every row whose non-NULL key occurs more than once, unchanged (all group members)."""
    keys = key_counts(df, _col(df, column)).where(F.col(KEY).isNotNull() & (F.col(N) > 1))
    return semi_join_by_counted_keys(df, column, keys, max_broadcast)


# ------------------------------------------------------- allowed values and parents


def aligned_key(value: Column, from_type: T.DataType, to_type: T.DataType) -> Column:
    """``value`` in ``to_type``, or NULL if that type has no equal value.

    A number that would change on the way (1.5 as an integer) is not equal to any.
    """
    if from_type == to_type:
        return value
    cast = value.try_cast(to_type)
    if isinstance(from_type, T.NumericType) and isinstance(to_type, T.NumericType):
        return F.when(cast.try_cast(from_type) == value, cast)
    return cast


def reference_keys(ref: DataFrame, ref_column: str, child_type: T.DataType) -> DataFrame:
    """Distinct non-NULL reference values in the child's type, as column ``__tc_ref``."""
    ref_type = column_type(ref, ref_column)
    k = aligned_key(_col(ref, ref_column), ref_type, child_type)
    return ref.select(k.alias(REF)).where(F.col(REF).isNotNull()).distinct()


def is_small(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` holds at most ``max_rows`` rows (one counting job; metadata for scans)."""
    return df.count() <= max_rows


def membership_metrics(
    df: DataFrame,
    column: str,
    ref: DataFrame,
    ref_column: str,
    ref_is_small: bool | None = None,
    max_broadcast: int = BROADCAST_MAX_KEYS,
    with_bad_values: bool = True,
) -> DataFrame:
    """One row: total_count, null_count, orphan_count, error_count, bad_values, error_ratio.

    ``orphan_count`` counts rows whose non-NULL value equals no non-NULL reference value;
    ``error_count`` adds the NULL rows; ``bad_values`` counts the distinct unknown values
    (NULL when ``with_bad_values`` is false).

    A reference proven small (``ref_is_small``, else a count of the raw reference) is
    broadcast and every row is probed map-side: no shuffle but the final one-row merge.
    Otherwise child rows are first counted per value (partial aggregation shrinks hot keys)
    and the distinct child values are joined with the distinct reference values.
    """
    child_type = column_type(df, column)
    keys = reference_keys(ref, ref_column, child_type).withColumn(HIT, F.lit(True))
    if ref_is_small is None:
        ref_is_small = is_small(ref.select(ref_column), max_broadcast)
    if ref_is_small:
        probe = df.select(_col(df, column).alias(KEY))
        joined = probe.join(F.broadcast(keys), probe[KEY] == keys[REF], "left")
        unknown = F.col(KEY).isNotNull() & F.col(HIT).isNull()
        aggs = [
            F.count(F.lit(1)).cast("bigint").alias("total_count"),
            F.count_if(F.col(KEY).isNull()).cast("bigint").alias("null_count"),
            F.count_if(unknown).cast("bigint").alias("orphan_count"),
        ]
        if with_bad_values:
            aggs.append(F.count_distinct(F.when(unknown, F.col(KEY))).cast("bigint").alias("bad_values"))
        else:
            aggs.append(F.lit(None).cast("bigint").alias("bad_values"))
        m = joined.agg(*aggs)
    else:
        counts = key_counts(df, _col(df, column))
        joined = counts.join(keys, counts[KEY] == keys[REF], "left")
        unknown = F.col(KEY).isNotNull() & F.col(HIT).isNull()
        m = joined.agg(
            F.coalesce(F.sum(N), F.lit(0)).cast("bigint").alias("total_count"),
            F.coalesce(F.sum(F.when(F.col(KEY).isNull(), F.col(N))), F.lit(0)).cast("bigint").alias("null_count"),
            F.coalesce(F.sum(F.when(unknown, F.col(N))), F.lit(0)).cast("bigint").alias("orphan_count"),
            F.count_if(unknown).cast("bigint").alias("bad_values"),
        )
    return m.select(
        "total_count",
        "null_count",
        "orphan_count",
        (F.col("null_count") + F.col("orphan_count")).alias("error_count"),
        "bad_values",
        error_ratio(F.col("null_count") + F.col("orphan_count"), F.col("total_count")).alias("error_ratio"),
    )


def unknown_key_counts(df: DataFrame, column: str, ref: DataFrame, ref_column: str, *extra_aggs: Column) -> DataFrame:
    """(column, rows, extra...) per distinct non-NULL value absent from the reference.

    Child rows are pre-aggregated per value before the join, so the join sees each value
    once.
    """
    child_type = column_type(df, column)
    keys = reference_keys(ref, ref_column, child_type)
    counts = (
        df.where(_col(df, column).isNotNull())
        .groupBy(_col(df, column).alias(KEY))
        .agg(F.count(F.lit(1)).alias(N), *extra_aggs)
    )
    unknown = counts.join(keys, counts[KEY] == keys[REF], "left_anti")
    return unknown.withColumnRenamed(KEY, column).withColumnRenamed(N, "rows")


def failing_membership_rows(
    df: DataFrame,
    column: str,
    ref: DataFrame,
    ref_column: str,
    max_broadcast: int = BROADCAST_MAX_KEYS,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Rows whose value is NULL or absent from the reference, unchanged, repeats kept.

    Against a large reference, rows of a hot key never go through a shuffle, whether the
    reference holds that key or not.
    """
    child_type = column_type(df, column)
    if is_small(ref.select(ref_column), max_broadcast):
        keys = F.broadcast(reference_keys(ref, ref_column, child_type))
        # A NULL never matches, so the anti join keeps NULL rows too.
        return df.join(keys, _col(df, column) == keys[REF], "left_anti")
    c = _col(df, column)
    counts = key_counts(df.where(c.isNotNull()), c).checkpoint()
    keys = reference_keys(ref, ref_column, child_type)
    unknown = counts.join(keys, counts[KEY] == keys[REF], "left_anti")
    found = semi_join_by_counted_keys(df, column, unknown, max_broadcast, hot_rows, counts)
    return found.unionByName(df.where(c.isNull()))
