"""Single-rule jobs over the bank tables: one check, its failing rows, and triage views.

Each function takes a session and the folder holding the tables and returns a lazy
DataFrame (jobs that must write, such as repairs, write before returning and return the
written table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.functions.metrics import error_ratio, verdict_literal
from tablecheck.functions.text import normalized_text
from tablecheck.jobs.common import one_row_metrics, rule, source
from tablecheck.operators import checks
from tablecheck.operators.repair import RepairError, fill_table, null_fill, staged_write
from tablecheck.operators.value_repair import newest_versions
from tablecheck.session import run_folder

BRANCH_NAME_REPAIR_RULE = 102
BALANCE_REPAIR_RULE = 503


# ----------------------------------------------------------------------------- NULLs


def null_check_branch_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branches without a name, out of all branches (only SQL NULL is missing)."""
    branches = source(spark, data_dir).read("branches")
    return one_row_metrics(checks.null_check(branches, "branch_name"), "branches", "branch_name")


def null_rows_branch_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every branch whose name is NULL, unchanged."""
    return checks.null_rows(source(spark, data_dir).read("branches"), "branch_name")


def _fill_to_new_table(spark: SparkSession, data_dir: str, table_name: str, rule_key: int, job: str) -> DataFrame:
    src = source(spark, data_dir)
    r = rule(spark, data_dir, rule_key)
    df = src.read(table_name)
    dest = f"{run_folder(spark, job)}/{table_name}"
    return staged_write(null_fill(df, r.check_column, r.fill_text), dest, sources=[src.location(table_name)])


def null_fill_branch_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branches with missing names set to the repair rule's default, written as a new table."""
    return _fill_to_new_table(spark, data_dir, "branches", BRANCH_NAME_REPAIR_RULE, "null_fill_branch_name")


def null_fill_account_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts with missing balances set to the repair rule's text default converted to double."""
    return _fill_to_new_table(spark, data_dir, "accounts", BALANCE_REPAIR_RULE, "null_fill_account_balance")


def null_check_and_repair_branch_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count NULL names, fill them into a new table, count again; grade on the first count."""
    src = source(spark, data_dir)
    r = rule(spark, data_dir, BRANCH_NAME_REPAIR_RULE)
    branches = src.read("branches")
    before = checks.null_check(branches, r.check_column).first()
    dest = f"{run_folder(spark, 'null_check_and_repair_branch_name')}/branches"
    fill_table(spark, branches, {r.check_column: r.fill_text}, dest, before["total_count"])
    after = checks.null_check(spark.read.parquet(dest), r.check_column)
    threshold = F.lit(str(r.threshold)).cast("decimal(12,9)")
    total, errors = F.lit(before["total_count"]).cast("bigint"), F.lit(before["error_count"]).cast("bigint")
    return after.select(
        total.alias("total_count"),
        errors.alias("errors_before"),
        F.col("error_count").cast("bigint").alias("errors_after"),
        errors.alias("filled_count"),
        error_ratio(errors, total).alias("error_ratio"),
        verdict_literal(errors, total, threshold).alias("verdict"),
    )


# ---------------------------------------------------------------- allowed values


def allowed_values_check_loan_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans whose type is NULL or not in the allowed list (exact comparison)."""
    src = source(spark, data_dir)
    m = checks.membership_metrics(src.read("loans"), "loan_type", src.read("loan_type_values"), "AttributeValue")
    return one_row_metrics(m, "loans", "loan_type")


def disallowed_loan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loan whose type is NULL or not allowed, unchanged."""
    src = source(spark, data_dir)
    return checks.failing_membership_rows(src.read("loans"), "loan_type", src.read("loan_type_values"), "AttributeValue")


def disallowed_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each failing loan type (NULL as its own row) with how many loans carry it."""
    src = source(spark, data_dir)
    loans = src.read("loans")
    unknown = checks.unknown_key_counts(loans, "loan_type", src.read("loan_type_values"), "AttributeValue")
    nulls = loans.where(F.col("loan_type").isNull()).agg(F.count(F.lit(1)).alias("rows")).where("rows > 0")
    return unknown.select("loan_type", "rows").unionByName(nulls.select(F.lit(None).cast("string").alias("loan_type"), "rows"))


# --------------------------------------------------------------- referential checks


def referential_integrity_txn_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction rows whose account is NULL or unknown, out of all rows."""
    src = source(spark, data_dir)
    m = checks.membership_metrics(src.read("account_txns"), "account_id", src.read("accounts"), "account_id")
    return one_row_metrics(m, "account_txns", "account_id")


def orphan_txn_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction row whose account is NULL or unknown, unchanged, repeats kept."""
    src = source(spark, data_dir)
    return checks.failing_membership_rows(src.read("account_txns"), "account_id", src.read("accounts"), "account_id")


def orphan_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unknown account id used by transactions, with row count and time span."""
    src = source(spark, data_dir)
    out = checks.unknown_key_counts(
        src.read("account_txns"),
        "account_id",
        src.read("accounts"),
        "account_id",
        F.min("txn_ts").alias("first_txn_ts"),
        F.max("txn_ts").alias("last_txn_ts"),
    )
    return out.select("account_id", "rows", "first_txn_ts", "last_txn_ts")


# ------------------------------------------------------------------ duplicate checks


def duplicate_check_holder_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holders whose email (exact, non-NULL) belongs to another holder row too; every member counts."""
    holders = source(spark, data_dir).read("account_holders")
    return one_row_metrics(checks.duplicate_check(holders, "email"), "account_holders", "email")


def duplicate_check_normalized_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the exact email check, but ignoring case and surrounding white space."""
    holders = source(spark, data_dir).read("account_holders")
    m = checks.duplicate_check(holders, "email", key=normalized_text(holders["email"]))
    return one_row_metrics(m, "account_holders", "email")


def duplicate_holder_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every holder row whose email is shared with another row, unchanged."""
    return checks.duplicate_rows(source(spark, data_dir).read("account_holders"), "email")


def duplicate_txn_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transactions with one row per id, its newest version, written as a new table; older
    versions are written aside."""
    txns, folder = source(spark, data_dir).read("account_txns"), run_folder(spark, "duplicate_txn_repair")
    newest, older = newest_versions(txns, "txn_id", "loaded_at")
    newest = staged_write(newest, f"{folder}/account_txns")
    staged_write(older, f"{folder}/superseded")
    ids = F.count_distinct("txn_id")
    kept, given = newest.agg(F.count("txn_id"), ids).first(), txns.agg(ids).first()
    if set(kept) != set(given):
        raise RepairError(f"{given[0]} transaction ids became {kept[1]} in {kept[0]} rows")
    return newest


def duplicate_email_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each email held by two or more holder rows, with its row count."""
    return checks.duplicate_keys(source(spark, data_dir).read("account_holders"), "email")


# ------------------------------------------------------------------ reference SQL
# Independent formulations in plain SQL (DuckDB dialect, tables as views of the same
# names), used by the tests to check the jobs above.

NULL_CHECK_BRANCH_NAME_SQL = """
SELECT 'branches' AS table_name, 'branch_name' AS column_name,
       count(*) AS total_count,
       count(*) FILTER (WHERE branch_name IS NULL) AS error_count,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE (count(*) FILTER (WHERE branch_name IS NULL))::DOUBLE / count(*) END AS error_ratio
FROM branches
"""

NULL_ROWS_BRANCH_NAME_SQL = "SELECT * FROM branches WHERE branch_name IS NULL"

NULL_FILL_BRANCH_NAME_SQL = """
SELECT branch_id,
       coalesce(branch_name, (SELECT coalesce(default_value, 'default') FROM dq_rules WHERE rule_key = 102)) AS branch_name,
       region_code, opened_on, manager_employee_id
FROM branches
"""

NULL_FILL_ACCOUNT_BALANCE_SQL = """
SELECT account_id, customer_id, branch_id, account_type, currency, opened_at,
       coalesce(balance, (SELECT CAST(default_value AS DOUBLE) FROM dq_rules WHERE rule_key = 503)) AS balance,
       status
FROM accounts
"""

NULL_CHECK_AND_REPAIR_BRANCH_NAME_SQL = """
WITH c AS (
  SELECT count(*) AS total_count, count(*) FILTER (WHERE branch_name IS NULL) AS errors
  FROM branches),
r AS (SELECT CAST(threshold AS DECIMAL(12,9)) AS t FROM dq_rules WHERE rule_key = 102)
SELECT total_count, errors AS errors_before, CAST(0 AS BIGINT) AS errors_after, errors AS filled_count,
       CASE WHEN total_count = 0 THEN 0.0 ELSE errors::DOUBLE / total_count END AS error_ratio,
       CASE WHEN CAST(errors AS DECIMAL(38,9)) = t * total_count THEN 'Pass'
            WHEN errors > 0 AND CAST(errors AS DECIMAL(38,9)) < t * total_count THEN 'Partially Pass'
            ELSE 'Fail' END AS verdict
FROM c, r
"""

ALLOWED_VALUES_CHECK_LOAN_TYPE_SQL = """
SELECT 'loans' AS table_name, 'loan_type' AS column_name, count(*) AS total_count,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM loan_type_values v WHERE v.AttributeValue = l.loan_type)) AS error_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) FILTER (WHERE NOT EXISTS (
            SELECT 1 FROM loan_type_values v WHERE v.AttributeValue = l.loan_type)))::DOUBLE / count(*) END AS error_ratio
FROM loans l
"""

DISALLOWED_LOAN_ROWS_SQL = """
SELECT * FROM loans l
WHERE NOT EXISTS (SELECT 1 FROM loan_type_values v WHERE v.AttributeValue = l.loan_type)
"""

DISALLOWED_VALUE_COUNTS_SQL = """
SELECT loan_type, count(*) AS rows FROM loans l
WHERE NOT EXISTS (SELECT 1 FROM loan_type_values v WHERE v.AttributeValue = l.loan_type)
GROUP BY loan_type
"""

REFERENTIAL_INTEGRITY_TXN_ACCOUNT_SQL = """
SELECT 'account_txns' AS table_name, 'account_id' AS column_name, count(*) AS total_count,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = t.account_id)) AS error_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) FILTER (WHERE NOT EXISTS (
            SELECT 1 FROM accounts a WHERE a.account_id = t.account_id)))::DOUBLE / count(*) END AS error_ratio
FROM account_txns t
"""

ORPHAN_TXN_ROWS_SQL = """
SELECT * FROM account_txns t
WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = t.account_id)
"""

ORPHAN_KEY_COUNTS_SQL = """
SELECT account_id, count(*) AS rows, min(txn_ts) AS first_txn_ts, max(txn_ts) AS last_txn_ts
FROM account_txns t
WHERE account_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = t.account_id)
GROUP BY account_id
"""

DUPLICATE_CHECK_HOLDER_EMAIL_SQL = """
WITH d AS (SELECT email FROM account_holders WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)
SELECT 'account_holders' AS table_name, 'email' AS column_name, count(*) AS total_count,
       count(*) FILTER (WHERE email IN (SELECT email FROM d)) AS error_count,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE (count(*) FILTER (WHERE email IN (SELECT email FROM d)))::DOUBLE / count(*) END AS error_ratio
FROM account_holders
"""

DUPLICATE_CHECK_NORMALIZED_EMAIL_SQL = """
WITH h AS (SELECT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS k FROM account_holders),
d AS (SELECT k FROM h WHERE k IS NOT NULL GROUP BY k HAVING count(*) > 1)
SELECT 'account_holders' AS table_name, 'email' AS column_name, count(*) AS total_count,
       count(*) FILTER (WHERE k IN (SELECT k FROM d)) AS error_count,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE (count(*) FILTER (WHERE k IN (SELECT k FROM d)))::DOUBLE / count(*) END AS error_ratio
FROM h
"""

DUPLICATE_HOLDER_ROWS_SQL = """
SELECT * FROM account_holders
WHERE email IN (SELECT email FROM account_holders WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)
"""

DUPLICATE_EMAIL_KEYS_SQL = """
SELECT email, count(*) AS rows FROM account_holders WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
"""
