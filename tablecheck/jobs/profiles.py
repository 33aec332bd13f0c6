"""Whole-schema jobs over the bank tables: profiles, link checks, feed duplicates, cascades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecheck.jobs.common import source
from tablecheck.operators import duplicates, profile
from tablecheck.operators.cascade import Link, cascade_orphans as cascade
from tablecheck.functions.text import normalized_text
from tablecheck.operators.checks import BROADCAST_MAX_KEYS, is_small, reference_keys, unknown_key_counts
from tablecheck.operators.links import discover_links
from tablecheck.plans.rules import REFERENTIAL, rule_catalog

CHECKED_TABLES = ["branches", "account_holders", "accounts", "loans", "account_txns"]

# Key column of each checked table.
TABLE_KEYS = {
    "branches": "branch_id",
    "account_holders": "customer_id",
    "accounts": "account_id",
    "loans": "loan_id",
    "account_txns": "txn_id",
}

# Foreign-key links among the checked tables: (child, column, parent, parent column).
TABLE_LINKS = [
    ("account_holders", "home_branch_id", "branches", "branch_id"),
    ("accounts", "branch_id", "branches", "branch_id"),
    ("loans", "branch_id", "branches", "branch_id"),
    ("accounts", "customer_id", "account_holders", "customer_id"),
    ("loans", "customer_id", "account_holders", "customer_id"),
    ("account_txns", "account_id", "accounts", "account_id"),
    ("account_txns", "counterparty_account_id", "accounts", "account_id"),
]

# Coded columns and their allowed-value lists: (table, column, list table).
CODED_COLUMNS = [
    ("loans", "loan_type", "loan_type_values"),
    ("accounts", "currency", "currency_values"),
    ("account_txns", "currency", "currency_values"),
]
LIST_COLUMN = "AttributeValue"


def null_profile_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count and ratio of every column of every checked table, in one job."""
    src = source(spark, data_dir)
    return profile.null_profile({t: src.read(t) for t in CHECKED_TABLES})


def key_uniqueness_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate check of each checked table's key column, in one job."""
    src = source(spark, data_dir)
    return profile.key_uniqueness({t: (src.read(t), TABLE_KEYS[t]) for t in CHECKED_TABLES})


def referential_integrity_all_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every foreign-key link among the checked tables, NULL and unknown references apart."""
    src = source(spark, data_dir)
    return profile.link_integrity([(c, src.read(c), cc, p, src.read(p), pc) for c, cc, p, pc in TABLE_LINKS])


def allowed_values_all_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every coded column against its allowed-value list, in one job."""
    src = source(spark, data_dir)
    return profile.list_integrity([(t, src.read(t), c, lt, src.read(lt), LIST_COLUMN) for t, c, lt in CODED_COLUMNS])


def allowed_value_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each failing non-NULL value of every coded column, with its row count and the allowed
    value it equals after trimming white space and ignoring case (NULL when none does).

    Shows which allowed-value failures a normalising repair would fix.  The checked table is
    pre-aggregated per value before any join; the list is broadcast only when proven small.
    """
    src = source(spark, data_dir)
    parts = []
    for t, c, lt in CODED_COLUMNS:
        df, lst = src.read(t), src.read(lt)
        failing = unknown_key_counts(df, c, lst, LIST_COLUMN).select(F.col(c).alias("value"), "rows")
        allowed = (
            lst.where(F.col(LIST_COLUMN).isNotNull())
            .select(normalized_text(F.col(LIST_COLUMN)).alias("norm"), F.col(LIST_COLUMN).cast("string").alias("allowed"))
            .groupBy("norm")
            .agg(F.min("allowed").alias("suggested_value"))
        )
        if is_small(lst.select(LIST_COLUMN), BROADCAST_MAX_KEYS):
            allowed = F.broadcast(allowed)
        joined = failing.join(allowed, normalized_text(F.col("value").cast("string")) == allowed["norm"], "left")
        parts.append(
            joined.select(
                F.lit(t).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.col("value").cast("string").alias("value"),
                "suggested_value",
                F.col("rows").cast("bigint").alias("rows"),
            )
        )
    return profile.union_all(parts)


def txn_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day: rows, NULL and unknown accounts, rows with repeated ids, NULL amounts.

    The feed is pre-aggregated per (day, account) and per (day, txn id) before any join or
    window, so the hot settlement account and replayed rows shrink map-side.
    """
    src = source(spark, data_dir)
    txns = src.read("account_txns").withColumn("txn_date", F.to_date("txn_ts"))
    base = txns.groupBy("txn_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("account_id").isNull()).alias("null_account_rows"),
        F.count_if(F.col("amount").isNull()).alias("null_amount_rows"),
    )
    keys = reference_keys(src.read("accounts"), "account_id", txns.schema["account_id"].dataType)
    per_account = txns.where(F.col("account_id").isNotNull()).groupBy("txn_date", "account_id").agg(F.count(F.lit(1)).alias("n"))
    orphans = (
        per_account.join(keys, per_account["account_id"] == keys["__tc_ref"], "left_anti")
        .groupBy("txn_date")
        .agg(F.sum("n").alias("orphan_account_rows"))
    )
    per_id = txns.groupBy("txn_date", "txn_id").agg(F.count(F.lit(1)).alias("n"))
    id_total = F.sum("n").over(Window.partitionBy("txn_id"))
    repeated = (
        per_id.withColumn("id_rows", id_total)
        .where((F.col("id_rows") >= 2) & F.col("txn_id").isNotNull())
        .groupBy("txn_date")
        .agg(F.sum("n").alias("repeated_id_rows"))
    )
    out = base.join(orphans, "txn_date", "left").join(repeated, "txn_date", "left")
    return out.select(
        "txn_date",
        F.col("rows").cast("bigint"),
        F.col("null_account_rows").cast("bigint"),
        F.coalesce("orphan_account_rows", F.lit(0)).cast("bigint").alias("orphan_account_rows"),
        F.coalesce("repeated_id_rows", F.lit(0)).cast("bigint").alias("repeated_id_rows"),
        F.col("null_amount_rows").cast("bigint"),
    )


def duplicate_txn_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction id delivered more than once: rows and distinct versions."""
    return duplicates.repeated_keys(source(spark, data_dir).read("account_txns"), "txn_id")


def exact_duplicate_txn_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each full transaction row arriving two or more times, with its number of copies."""
    return duplicates.exact_duplicate_rows(source(spark, data_dir).read("account_txns"), "txn_id")


def conflicting_txn_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids delivered in differing versions, with load-time span and latest amount."""
    return duplicates.conflicting_versions(source(spark, data_dir).read("account_txns"), "txn_id", "loaded_at", "amount")


def foreign_key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The links among the checked tables that their values show, and whether a referential-integrity
    rule guards them."""
    src = source(spark, data_dir)
    found = discover_links({t: src.read(t) for t in CHECKED_TABLES})
    rules = rule_catalog(src.read("dq_rules"), src.read("dataset_config")).where(F.col("rule_type") == REFERENTIAL)
    guarded = rules.select(
        F.col("table_name").alias("child_table"), F.col("check_column").alias("child_column"),
        F.col("reference_table").alias("parent_table"), F.col("reference_column").alias("parent_column"),
    ).distinct().withColumn("guarded", F.lit(True))
    link = ["child_table", "child_column", "parent_table", "parent_column"]
    return found.join(F.broadcast(guarded), link, "left").withColumn("has_rule", F.col("guarded").isNotNull()).drop("guarded")


CASCADE_LINKS = [
    Link("account_holders", "home_branch_id", "branches", "branch_id"),
    Link("accounts", "branch_id", "branches", "branch_id"),
    Link("loans", "branch_id", "branches", "branch_id"),
    Link("accounts", "customer_id", "account_holders", "customer_id"),
    Link("loans", "customer_id", "account_holders", "customer_id"),
    Link("account_txns", "account_id", "accounts", "account_id"),
]


def cascading_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed directly and by cascade until every kept row references kept rows."""
    src = source(spark, data_dir)
    return cascade(spark, {t: src.read(t) for t in CHECKED_TABLES}, CASCADE_LINKS, always_kept={"branches"})


# ------------------------------------------------------------------ reference SQL
# Independent formulations in plain SQL (DuckDB dialect), used by the tests.

KEY_UNIQUENESS_ALL_TABLES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{k}' AS column_name, count(*) AS total_count,
       count(*) FILTER (WHERE {k} IN (SELECT {k} FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1)) AS error_count,
       (SELECT count(*) FROM (SELECT {k} FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1)) AS duplicate_keys,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) FILTER (WHERE {k} IN (
            SELECT {k} FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1)))::DOUBLE / count(*) END AS error_ratio
FROM {t}"""
    for t, k in TABLE_KEYS.items()
)

REFERENTIAL_INTEGRITY_ALL_LINKS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS child_table, '{cc}' AS child_column, '{p}' AS parent_table, '{pc}' AS parent_column,
       count(*) AS total_count,
       count(*) FILTER (WHERE x.{cc} IS NULL) AS null_count,
       count(*) FILTER (WHERE x.{cc} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{pc} = x.{cc})) AS orphan_count,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{pc} = x.{cc})) AS error_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) FILTER (WHERE NOT EXISTS (
            SELECT 1 FROM {p} y WHERE y.{pc} = x.{cc})))::DOUBLE / count(*) END AS error_ratio
FROM {c} x"""
    for c, cc, p, pc in TABLE_LINKS
)

ALLOWED_VALUES_ALL_LISTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, '{lt}' AS list_table, count(*) AS total_count,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {lt} v WHERE v.AttributeValue = x.{c})) AS error_count,
       count(DISTINCT x.{c}) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {lt} v WHERE v.AttributeValue = x.{c})) AS bad_values,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) FILTER (WHERE NOT EXISTS (
            SELECT 1 FROM {lt} v WHERE v.AttributeValue = x.{c})))::DOUBLE / count(*) END AS error_ratio
FROM {t} x"""
    for t, c, lt in CODED_COLUMNS
)

ALLOWED_VALUE_NEAR_MISSES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, x.{c} AS value,
       (SELECT min(v.AttributeValue) FROM {lt} v
         WHERE lower(regexp_replace(v.AttributeValue, '^\\s+|\\s+$', '', 'g'))
             = lower(regexp_replace(x.{c}, '^\\s+|\\s+$', '', 'g'))) AS suggested_value,
       count(*) AS rows
FROM {t} x
WHERE x.{c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {lt} v WHERE v.AttributeValue = x.{c})
GROUP BY x.{c}"""
    for t, c, lt in CODED_COLUMNS
)

TXN_DAILY_QUALITY_SQL = """
WITH rep AS (SELECT txn_id FROM account_txns GROUP BY txn_id HAVING count(*) >= 2)
SELECT CAST(txn_ts AS DATE) AS txn_date, count(*) AS rows,
       count(*) FILTER (WHERE account_id IS NULL) AS null_account_rows,
       count(*) FILTER (WHERE account_id IS NOT NULL
                        AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = t.account_id)) AS orphan_account_rows,
       count(*) FILTER (WHERE txn_id IN (SELECT txn_id FROM rep)) AS repeated_id_rows,
       count(*) FILTER (WHERE amount IS NULL) AS null_amount_rows
FROM account_txns t
GROUP BY 1
"""

DUPLICATE_TXN_IDS_SQL = """
WITH v AS (SELECT *, count(*) AS c FROM account_txns GROUP BY ALL)
SELECT txn_id, CAST(sum(c) AS BIGINT) AS rows, count(*) AS versions FROM v GROUP BY txn_id HAVING sum(c) >= 2
"""

EXACT_DUPLICATE_TXN_ROWS_SQL = """
SELECT *, count(*) AS copies FROM account_txns GROUP BY ALL HAVING count(*) >= 2
"""

CONFLICTING_TXN_VERSIONS_SQL = """
WITH v AS (SELECT *, count(*) AS c FROM account_txns GROUP BY ALL)
SELECT txn_id, count(*) AS versions, CAST(sum(c) AS BIGINT) AS rows,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       arg_max({'a': amount}, loaded_at).a AS latest_amount
FROM v GROUP BY txn_id HAVING count(*) >= 2
"""

CASCADING_ORPHANS_SQL = """
WITH h_ok AS (SELECT * FROM account_holders h WHERE home_branch_id IN (SELECT branch_id FROM branches)),
a_ok AS (SELECT * FROM accounts a WHERE branch_id IN (SELECT branch_id FROM branches)
                                   AND customer_id IN (SELECT customer_id FROM h_ok)),
l_ok AS (SELECT * FROM loans l WHERE branch_id IN (SELECT branch_id FROM branches)
                                AND customer_id IN (SELECT customer_id FROM h_ok)),
t_ok AS (SELECT * FROM account_txns t WHERE account_id IN (SELECT account_id FROM a_ok)),
h_d AS (SELECT count(*) AS n FROM account_holders WHERE home_branch_id IS NULL OR home_branch_id NOT IN (SELECT branch_id FROM branches)),
a_d AS (SELECT count(*) AS n FROM accounts WHERE branch_id IS NULL OR branch_id NOT IN (SELECT branch_id FROM branches)
                                     OR customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM account_holders)),
l_d AS (SELECT count(*) AS n FROM loans WHERE branch_id IS NULL OR branch_id NOT IN (SELECT branch_id FROM branches)
                                  OR customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM account_holders)),
t_d AS (SELECT count(*) AS n FROM account_txns WHERE account_id IS NULL OR account_id NOT IN (SELECT account_id FROM accounts))
SELECT 'branches' AS table_name, (SELECT count(*) FROM branches) AS total_rows, 0 AS direct_removed, 0 AS cascade_removed,
       (SELECT count(*) FROM branches) AS kept_rows
UNION ALL SELECT 'account_holders', (SELECT count(*) FROM account_holders), (SELECT n FROM h_d),
       (SELECT count(*) FROM account_holders) - (SELECT n FROM h_d) - (SELECT count(*) FROM h_ok), (SELECT count(*) FROM h_ok)
UNION ALL SELECT 'accounts', (SELECT count(*) FROM accounts), (SELECT n FROM a_d),
       (SELECT count(*) FROM accounts) - (SELECT n FROM a_d) - (SELECT count(*) FROM a_ok), (SELECT count(*) FROM a_ok)
UNION ALL SELECT 'loans', (SELECT count(*) FROM loans), (SELECT n FROM l_d),
       (SELECT count(*) FROM loans) - (SELECT n FROM l_d) - (SELECT count(*) FROM l_ok), (SELECT count(*) FROM l_ok)
UNION ALL SELECT 'account_txns', (SELECT count(*) FROM account_txns), (SELECT n FROM t_d),
       (SELECT count(*) FROM account_txns) - (SELECT n FROM t_d) - (SELECT count(*) FROM t_ok), (SELECT count(*) FROM t_ok)
"""
