"""Rule history: copies count once, runs stand beside the one before, and jumps stand out."""

import os
import statistics
from decimal import Decimal

from tablecheck.jobs import history


def test_runs_are_numbered_and_compared_with_the_one_before(spark):
    # Made-up results: (rule, run, total, errors, second); run 2 was appended twice.
    made = [(1, 1, 10, 1, 1), (1, 2, 100, 1, 5), (1, 2, 100, 1, 5), (1, 3, 0, 0, 3), (2, 1, 4, 4, 1)]
    rows = [(r, k, "t", "c", n, e, Decimal("0.1"), f"2026-01-01 00:00:0{s}") for r, k, n, e, s in made]
    schema = "rule_key long, run_key long, table_name string, column_name string, total_count long, error_count long, threshold decimal(12,9), recorded_at string"
    columns = ["rule_key", "run_key", "run_no", "error_ratio", "verdict", "previous_error_ratio", "previous_verdict"]
    found = history.run_history(spark.createDataFrame(rows, schema)).select(columns).collect()
    assert sorted(map(tuple, found), key=lambda r: (r[0], r[2])) == [
        (1, 1, 1, 0.1, "Pass", None, None),
        (1, 3, 2, 0.0, "Fail", 0.1, "Pass"),
        (1, 2, 3, 0.01, "Partially Pass", 0.0, "Fail"),
        (2, 1, 1, 1.0, "Fail", None, None),
    ]


def test_every_recorded_result_appears_once(spark, sf0001):
    recorded = spark.read.parquet(os.path.join(sf0001, "rule_run_results.parquet"))
    found = history.rule_suite_history(spark, sf0001)
    assert found.count() == recorded.select("rule_key", "run_key").distinct().count() > 0


def test_first_errors_after_clean_runs_are_a_jump_and_steady_ones_never(spark):
    """Made-up results: rule 1 fails after ten clean runs, rule 2 always fails, run 5 was empty."""
    rows = []
    for run in range(13):
        rows += [(1, run, 0 if run == 5 else 10, run >= 11), (2, run, 3, 3)] * (1 + run % 2)
    made = spark.createDataFrame([(r, k, n, int(e), f"2026-01-01 00:00:{k:02}") for r, k, n, e in rows], "rule_key long, run_key long, total_count long, error_count long, recorded_at string")
    found = {(r["rule_key"], r["run_key"]): r["is_anomaly"] for r in history.run_anomalies(made).collect()}
    assert found == {(1, 11): True, (1, 12): False, (2, 10): False, (2, 11): False, (2, 12): False}


def test_anomalies_equal_plain_python(spark, odd, sf0001):
    for folder in (odd, sf0001):
        rows = {(r["rule_key"], r["run_key"]): r for r in spark.read.parquet(os.path.join(folder, "rule_run_results.parquet")).collect() if r["total_count"]}
        runs = {}
        for r in sorted(rows.values(), key=lambda r: (r["recorded_at"], r["run_key"])):
            runs.setdefault(r["rule_key"], []).append((r["run_key"], r["error_count"] / r["total_count"]))
        expected = {}
        for rule, found in runs.items():
            for i in range(10, len(found)):
                last = [x for _, x in found[i - 10 : i]]
                expected[rule, found[i][0]] = found[i][1] > statistics.fmean(last) + 3 * statistics.pstdev(last) + 1e-9
        assert {(r["rule_key"], r["run_key"]): r["is_anomaly"] for r in history.rule_run_anomalies(spark, folder).collect()} == expected
