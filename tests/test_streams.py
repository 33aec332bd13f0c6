"""Streaming jobs agree with their batch counterparts, also across a restart."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablecheck.jobs import approx as approx_jobs
from tablecheck.jobs import checks as check_jobs
from tablecheck.jobs.common import rules_of, source
from tablecheck.session import list_names
from tablecheck.streaming import feeds


def test_restart_counts_each_row_once(spark, sf0001, tmp_path):
    """Feed split into parts: two land, the stream runs, a third lands, the stream resumes."""
    src = source(spark, sf0001)
    txns = src.read("account_txns")
    parts = txns.randomSplit([1.0, 1.0, 1.0], seed=3)
    feed = tmp_path / "feed"
    for i, p in enumerate(parts[:2]):
        p.coalesce(1).write.parquet(str(feed / f"part{i}"))
    out = str(tmp_path / "out")

    def run():
        stream = spark.readStream.schema(txns.schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(str(feed))
        feeds.track_key_counts(stream.select("txn_id"), "txn_id", out + "/ids")
        stream = spark.readStream.schema(txns.schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(str(feed))
        feeds.split_quarantine(stream, src.read("accounts"), src.read("currency_values"), out + "/q")

    run()
    parts[2].coalesce(1).write.parquet(str(feed / "part2"))
    run()
    counts = feeds.current_key_counts(spark, "txn_id", txns.schema["txn_id"].dataType, out + "/ids")
    assert counts.agg(F.sum("rows")).first()[0] == txns.count()
    clean, quarantined = feeds.clean_rows(spark, out + "/q"), feeds.quarantined_rows(spark, out + "/q")
    assert clean.columns == txns.columns
    assert clean.unionByName(quarantined.drop("reasons")).exceptAll(txns).isEmpty()
    assert clean.count() + quarantined.count() == txns.count()
    orphans = check_jobs.orphan_txn_rows(spark, sf0001).count()
    assert quarantined.where(F.array_contains("reasons", "unknown_account") | F.array_contains("reasons", "null_account")).count() == orphans


def test_all_landed_files_make_one_batch(spark, tmp_path):
    spark.range(40).selectExpr("id % 10 as k").repartition(4).write.parquet(str(tmp_path / "feed"))
    stream = feeds.read_stream(spark, str(tmp_path / "feed"), spark.range(0).selectExpr("id as k").schema)
    feeds.track_key_counts(stream, "k", str(tmp_path / "out"))
    assert list_names(spark, str(tmp_path / "out" / "log")) == ["batch_id=0"]
    counts = feeds.current_key_counts(spark, "k", stream.schema["k"].dataType, str(tmp_path / "out"))
    assert sorted(tuple(r) for r in counts.collect()) == [(k, 4) for k in range(10)]


def test_seen_ids_are_kept_on_disk(spark, tmp_path):
    spark.range(9).selectExpr("id % 5 as txn_id").write.parquet(str(tmp_path / "feed"))
    stream = feeds.read_stream(spark, str(tmp_path / "feed"), spark.read.parquet(str(tmp_path / "feed")).schema)
    own = [spark.conf.get(k, None) for k in feeds.STATE_ON_DISK]
    feeds.track_key_counts(stream, "txn_id", str(tmp_path / "out"))
    assert "RocksDBStateStoreProvider" in (tmp_path / "out/checkpoint/offsets/0").read_text()
    assert [spark.conf.get(k, None) for k in feeds.STATE_ON_DISK] == own


def test_rule_metrics_of_several_files_take_one_batch(spark, sf0001, tmp_path):
    src = source(spark, sf0001)
    txns, out = src.read("account_txns"), str(tmp_path / "out")
    txns.repartition(3).write.parquet(str(tmp_path / "feed"))
    rules = [r for r in rules_of(spark, sf0001) if r.table_name == "account_txns" and r.runnable]
    refs = {r.reference_table: src.read(r.reference_table) for r in rules if r.reference_table}
    feeds.track_rule_metrics(spark, feeds.read_stream(spark, str(tmp_path / "feed"), txns.schema), rules, refs, out)
    assert [n for n in list_names(spark, f"{out}/metrics_checkpoint/commits") if n.isdigit()] == ["0"]
    got = feeds.current_rule_metrics(spark, rules, {f.name: f.dataType for f in txns.schema.fields}, out)
    assert {r["total_count"] for r in got.collect()} == {txns.count()}


def test_many_keys_are_not_broadcast(spark):
    rows = spark.createDataFrame([(1,), (5,), (None,)], "k long")
    for most, join in ((3, "BroadcastHashJoin"), (2, "SortMergeJoin")):
        flagged = feeds.with_membership_flag(rows, "k", spark.range(3), "id", "bad", max_broadcast=most)
        assert {tuple(r) for r in flagged.collect()} == {(1, False), (5, True), (None, True)}
        assert join in flagged._jdf.queryExecution().executedPlan().toString()


def test_approx_distinct_within_bound(spark, sf001):
    txns = source(spark, sf001).read("account_txns")
    got = {r["column_name"]: r["approx_distinct"] for r in approx_jobs.approx_distinct_per_column(spark, sf001).collect()}
    for c in txns.columns:
        exact = txns.where(F.col(c).isNotNull()).select(c).distinct().count()
        assert abs(got[c] - exact) <= 0.05 * exact, c


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_orphan_ratio_is_exact(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    a = approx_jobs.approx_orphan_ratio(spark, data_dir).first()
    e = check_jobs.referential_integrity_txn_account(spark, data_dir).first()
    exact_orphans = e["error_count"] - a["null_count"]
    assert a["total_count"] == e["total_count"]
    assert a["approx_orphan_count"] == exact_orphans
