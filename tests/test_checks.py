"""Row checks, repairs and verdicts on small hand-made rows, including odd ones."""

from __future__ import annotations

import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablecheck.functions.metrics import verdict_literal, verdict_monotone
from tablecheck.jobs import files as file_jobs
from tablecheck.operators import checks, value_repair
from tablecheck.operators.repair import RepairError, null_fill, staged_write


@pytest.fixture(scope="module")
def edge(spark):
    rows = [(1, "a"), (2, "a"), (3, "a"), (4, "b"), (5, None), (6, None), (7, "A"), (8, ""), (9, "a "), (10, "z")]
    return spark.createDataFrame(rows, "id int, k string")


@pytest.fixture(scope="module")
def values(spark):
    return spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "AttributeValue string")


def ids(df):
    return sorted(r["id"] for r in df.collect())


def test_null_check(edge):
    assert ids(checks.null_rows(edge, "k")) == [5, 6]
    m = checks.null_check(edge, "k").first()
    assert (m["total_count"], m["error_count"]) == (10, 2)


def test_duplicate_check_counts_every_member(edge):
    assert ids(checks.duplicate_rows(edge, "k")) == [1, 2, 3]
    m = checks.duplicate_check(edge, "k").first()
    assert (m["total_count"], m["error_count"], m["duplicate_keys"]) == (10, 3, 1)


@pytest.mark.parametrize("small", [True, False])
def test_membership_null_always_fails(spark, edge, values, small):
    assert ids(checks.failing_membership_rows(edge, "k", values, "AttributeValue", max_broadcast=100 if small else 0)) == [5, 6, 7, 8, 9, 10]
    m = checks.membership_metrics(edge, "k", values, "AttributeValue", ref_is_small=small).first()
    assert (m["total_count"], m["null_count"], m["orphan_count"], m["error_count"], m["bad_values"]) == (10, 2, 4, 6, 4)


def test_shared_scan_matches_separate_checks(spark, edge, values):
    # Parents as integers against text child keys, with a repeated and a NULL parent key.
    parents = spark.createDataFrame([(1,), (2,), (2,), (None,)], "pid int")
    child = edge.withColumn("p", F.when(F.col("id") <= 3, F.col("id").cast("string")).when(F.col("id") == 4, F.lit("x")))
    probes = [("k", values, "AttributeValue"), ("p", parents, "pid"), ("k", parents, "pid")]
    m = checks.shared_scan_metrics(child, ["k", "p"], probes).first()
    assert (m["total_count"], m["nulls_0"], m["nulls_1"]) == (10, 2, 6)
    for j, (c, ref, rc) in enumerate(probes):
        separate = checks.membership_metrics(child, c, ref, rc, ref_is_small=False).first()
        assert m[f"misses_{j}"] == separate["error_count"]
    assert [m["misses_0"], m["misses_1"], m["misses_2"]] == [6, 8, 10]
    empty = spark.createDataFrame([], "id int, k string, p string")
    assert checks.shared_scan_metrics(empty, ["k"], probes[:1]).first().asDict() == {"total_count": 0, "nulls_0": 0, "misses_0": 0}


def test_empty_list_fails_every_row(spark, edge):
    empty = spark.createDataFrame([], "AttributeValue string")
    assert checks.membership_metrics(edge, "k", empty, "AttributeValue").first()["error_count"] == 10


def test_empty_table_gives_one_zero_row(spark, values):
    empty = spark.createDataFrame([], "id int, k string")
    for m in (
        checks.null_check(empty, "k"),
        checks.duplicate_check(empty, "k"),
        checks.membership_metrics(empty, "k", values, "AttributeValue"),
    ):
        row = m.first()
        assert (row["total_count"], row["error_count"], row["error_ratio"]) == (0, 0, 0.0)


def test_fill_changes_only_nulls_and_later_duplicates(edge):
    filled = null_fill(edge, "k", "default")
    assert checks.null_check(filled, "k").first()["error_count"] == 0
    assert ids(checks.duplicate_rows(filled, "k")) == [1, 2, 3, 5, 6]
    assert null_fill(filled, "k", "default").collect() == filled.collect()


def test_typed_fill_keeps_nan(spark):
    df = spark.createDataFrame([(1, None), (2, float("nan")), (3, 2.5)], "id int, v double")
    got = {r["id"]: r["v"] for r in null_fill(df, "v", "0").collect()}
    assert got[1] == 0.0 and got[3] == 2.5 and got[2] != got[2]


def test_staged_write_refuses_its_own_input(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame([(1, None)], "id int, k string").write.parquet(path)
    df = spark.read.parquet(path)
    with pytest.raises(RepairError):
        staged_write(null_fill(df, "k", "x"), path)
    assert spark.read.parquet(path).count() == 1


# (errors, total, threshold) -> (literal, monotone)
VERDICTS = [
    (0, 10, "0", "Pass", "Pass"),
    (0, 10, "0.05", "Fail", "Pass"),
    (1, 100, "0.05", "Partially Pass", "Partially Pass"),
    (1, 10, "0.1", "Pass", "Partially Pass"),
    (2, 10, "0.1", "Fail", "Fail"),
    (0, 0, "0", "Pass", "Pass"),
    (0, 0, "0.5", "Fail", "Pass"),
]


@pytest.mark.parametrize("errors,total,threshold,literal,monotone", VERDICTS)
def test_verdicts(spark, errors, total, threshold, literal, monotone):
    df = spark.createDataFrame([(errors, total, Decimal(threshold))], "e bigint, n bigint, t decimal(12,9)")
    row = df.select(verdict_literal(F.col("e"), F.col("n"), F.col("t")).alias("l"), verdict_monotone(F.col("e"), F.col("n"), F.col("t")).alias("m")).first()
    assert (row["l"], row["m"]) == (literal, monotone)


ARROW_TO_DICTIONARY = {"int32": "integer", "string": "string", "float": "float"}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_table_dictionary_validation(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    dictionary = pq.read_table(os.path.join(data_dir, "data_dictionary.parquet")).to_pylist()
    expected = set()
    for e in dictionary:
        t = e["table_name"]
        if t not in ("branches", "loans", "account_holders"):
            continue
        table = pq.read_table(os.path.join(data_dir, f"{t}.parquet"))
        col = e["column_name"]
        if col not in table.column_names:
            expected.add((t, col, "missing_column", None))
            continue
        declared = (e["data_type"] or "").lower()
        if declared in ARROW_TO_DICTIONARY.values() and ARROW_TO_DICTIONARY.get(str(table.schema.field(col).type)) != declared:
            expected.add((t, col, "wrong_type", None))
        if (e["is_not_null"] or "").lower() == "y":
            nulls = table.column(col).null_count
            if nulls:
                expected.add((t, col, "null_in_required", nulls))
    got = {tuple(r) for r in file_jobs.table_dictionary_validation(spark, data_dir).collect()}
    assert got == expected


def test_hot_key_split_keeps_every_row(spark):
    from tablecheck.operators.checks import semi_join_by_counted_keys, key_counts, KEY, N

    # Made-up skewed rows for the test: key 1 holds most rows, key 2 a few, key 3 one.
    rows = [(1, i) for i in range(50)] + [(2, i) for i in range(3)] + [(3, 0)]
    df = spark.createDataFrame(rows, "k int, i int")
    keys = key_counts(df, df["k"]).where(F.col(N) > 1)
    got = semi_join_by_counted_keys(df, "k", keys, max_broadcast=0, hot_rows=10)
    assert sorted(tuple(r) for r in got.collect()) == sorted(r for r in rows if r[0] in (1, 2))
    assert KEY not in got.columns


def test_link_integrity_same_with_small_and_large_parents(spark, edge, monkeypatch):
    from tablecheck.operators import profile

    parents = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "k string")
    child = edge.withColumn("k2", F.when(F.col("id") % 2 == 0, F.col("k")))
    links = [("c", child, "k", "p", parents, "k"), ("c", child, "k2", "p", parents, "k")]

    def rows():
        return sorted(tuple(r) for r in profile.link_integrity(links).collect())

    shared = rows()
    monkeypatch.setattr(checks, "BROADCAST_MAX_KEYS", 0)
    assert rows() == shared
    assert [r[4:8] for r in shared] == [(10, 2, 4, 6), (10, 6, 2, 8)]


def test_hot_keys_stay_out_of_the_shuffle_with_a_large_parent(spark):
    """Made-up rows for the test: key 1 has a parent and most rows, key 2 has none and many."""
    rows = [(1, i) for i in range(500)] + [(2, i) for i in range(200)] + [(k, 0) for k in range(3, 40)] + [(None, 1)]
    df = spark.createDataFrame(rows, "k int, i int").repartition(4).checkpoint()
    parents = spark.createDataFrame([(k,) for k in range(1, 40) if k % 5 != 2], "k int").checkpoint()
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}

    def shuffled(plan) -> int:
        metric = plan.metrics().get("shuffleRecordsWritten")
        below = plan.children()
        return (metric.get().value() if metric.isDefined() else 0) + sum(shuffled(below.apply(i)) for i in range(below.size()))

    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        got = checks.failing_membership_rows(df, "k", parents, "k", max_broadcast=0, hot_rows=100)
        found = [tuple(r) for r in got.collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted(found, key=str) == sorted((r for r in rows if r[0] is None or r[0] % 5 == 2), key=str)
    assert 0 < shuffled(got._jdf.queryExecution().executedPlan()) < 100


def test_newest_versions_on_both_ways(spark, monkeypatch):
    # Made-up rows for the test: a replay, a correction with a NULL, rows without a key.
    rows = [(1, 1, "a"), (1, 1, "a"), (1, 2, None), (2, 5, "b"), (3, 1, "x"), (3, 1, "x"), (None, 1, "n"), (None, 1, "n")]
    df = spark.createDataFrame(rows, "k int, at int, v string")
    for most in (100, 0):
        monkeypatch.setattr(value_repair, "BROADCAST_MAX_KEYS", most)
        newest, older = value_repair.newest_versions(df, "k", "at")
        expected = [(1, 2, None), (2, 5, "b"), (3, 1, "x"), (None, 1, "n"), (None, 1, "n")]
        assert sorted(map(tuple, newest.collect()), key=str) == sorted(expected, key=str)
        assert [tuple(r) for r in older.collect()] == [(1, 1, "a")]


def test_values_become_the_one_allowed_value_they_resemble(spark):
    # Made-up values for the test: 'É' has one match, 'ab' has two, a tab is no space.
    values = ["EUR", " eur ", "Eur", "É", "é", "ab", "\tEUR", "", None, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    ref = spark.createDataFrame([(v,) for v in ("EUR", "EUR", "é ", "AB", "Ab", None)], "a string")
    done = value_repair.to_listed_values(df, "v", ref, "a")
    assert [r["v"] for r in done.table.orderBy("i").collect()] == ["EUR", "EUR", "EUR", "é ", "é ", "ab", "\tEUR", "", None, None]
    assert (done.total_count, done.errors_before, done.repaired_count) == (10, 9, 4)
    again = value_repair.to_listed_values(done.table, "v", ref, "a")
    assert (again.errors_before, again.repaired_count) == (5, 0)
