"""Structured Streaming versions of the feed checks.

All queries read the feed with the file stream source and run with an ``availableNow``
trigger: they process what has landed, in one micro-batch, and stop.  Every micro-batch reads
the static sides again, so one for each file would cost files times keys.  Progress and
operator state live in a checkpoint folder, so a stopped query resumes where it left off.

Exactly-once output:

* additive rule metrics are a global streaming aggregate (one row of state) written in
  ``complete`` mode through ``foreachBatch``, replacing the metrics table each batch;
* per-key counts (duplicate ids) are an ``update``-mode stateful aggregation whose changed
  rows are written per batch id, overwriting that batch's folder when a batch is replayed;
  the current count of a key is its largest logged count;
* clean and quarantined rows go to parquet file sinks, whose commit log makes them
  exactly-once across restarts;
* windowed event-time counts use a watermark, so window state is dropped once it is past
  the allowance for late rows.

Static sides (account keys, value lists) are joined stream-static; they are broadcast only
when a count proves them small, otherwise both sides are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tablecheck.functions.metrics import error_ratio, verdict
from tablecheck.operators.checks import BROADCAST_MAX_KEYS, is_small, reference_keys
from tablecheck.plans.rules import ALLOWED_VALUES, DUPLICATE, NULL_CHECK, NULL_REPAIR, REFERENTIAL, Rule
from tablecheck.session import path_exists


def read_stream(spark: SparkSession, folder: str, schema: T.StructType, file_glob: str | None = None) -> DataFrame:
    """A file stream over the parquet files of ``folder`` (optionally matching ``file_glob``)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)


def _keys_for_join(ref: DataFrame, ref_column: str, child_type: T.DataType, max_broadcast: int = BROADCAST_MAX_KEYS) -> DataFrame:
    keys = reference_keys(ref, ref_column, child_type)
    # Without a hint, Spark may broadcast millions of keys, since their files are small.
    return F.broadcast(keys) if is_small(ref.select(ref_column), max_broadcast) else keys.hint("merge")


def with_membership_flag(
    stream: DataFrame, column: str, ref: DataFrame, ref_column: str, flag: str, max_broadcast: int = BROADCAST_MAX_KEYS
) -> DataFrame:
    """``stream`` plus boolean ``flag``: the value is NULL or absent from the reference."""
    keys = _keys_for_join(ref, ref_column, stream.schema[column].dataType, max_broadcast)
    keys = keys.select("__tc_ref", F.lit(True).alias("__hit"))
    joined = stream.join(keys, stream[column] == keys["__tc_ref"], "left")
    return joined.withColumn(flag, F.col("__hit").isNull()).drop("__tc_ref", "__hit")


#: Every id of a feed stays in the state, so it is kept on disk and not on the executors' heap.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def _start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start the query with its state on disk, unless the session names a place itself.

    A query keeps the settings it started with, so the session's own are put back at once.
    """
    own = [k for k in STATE_ON_DISK if spark.conf.get(k, None) is None]
    for k in own:
        spark.conf.set(k, STATE_ON_DISK[k])
    try:
        return writer.start()
    finally:
        for k in own:
            spark.conf.unset(k)


def _run_available(spark: SparkSession, writer: DataStreamWriter, checkpoint: str) -> None:
    q = _start(spark, writer.option("checkpointLocation", checkpoint).trigger(availableNow=True))
    q.awaitTermination()
    exc = q.exception()
    if exc is not None:
        raise exc


# ---------------------------------------------------------------- key counts (duplicates)


def track_key_counts(stream: DataFrame, key: str, folder: str) -> None:
    """Run the per-key count query to the end of available data; log under ``folder``."""
    counts = stream.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/log/batch_id={batch_id}")

    _run_available(stream.sparkSession, counts.writeStream.outputMode("update").foreachBatch(write), f"{folder}/checkpoint")


def current_key_counts(spark: SparkSession, key: str, key_type: T.DataType, folder: str) -> DataFrame:
    """(key, rows) as of the last processed batch: the largest logged count of each key."""
    schema = T.StructType([T.StructField(key, key_type), T.StructField("rows", T.LongType())])
    log = f"{folder}/log"
    if not path_exists(spark, log):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(log).groupBy(key).agg(F.max("rows").alias("rows"))


# ------------------------------------------------------------------------ rule metrics


@dataclass
class StreamRules:
    additive: list[Rule]
    duplicate: list[Rule]


def split_rules(rules: list[Rule]) -> StreamRules:
    additive = [r for r in rules if r.runnable and r.rule_type in (NULL_CHECK, NULL_REPAIR, ALLOWED_VALUES, REFERENTIAL)]
    duplicate = [r for r in rules if r.runnable and r.rule_type == DUPLICATE]
    return StreamRules(additive, duplicate)


def track_rule_metrics(
    spark: SparkSession,
    stream: DataFrame,
    rules: list[Rule],
    references: dict[str, DataFrame],
    folder: str,
) -> None:
    """Keep (rule_key, total_count, error_count) of the additive rules current in
    ``<folder>/metrics``, and per-key counts of each duplicate rule under ``<folder>/dup_<rule>``."""
    split = split_rules(rules)
    flagged = stream
    aggs = [F.count(F.lit(1)).alias("total_count")]
    for r in split.additive:
        flag = f"__bad_{r.rule_key}"
        if r.rule_type in (NULL_CHECK, NULL_REPAIR):
            flagged = flagged.withColumn(flag, F.col(r.check_column).isNull())
        else:
            flagged = with_membership_flag(flagged, r.check_column, references[r.reference_table], r.reference_column, flag)
        aggs.append(F.count_if(F.col(flag)).alias(f"e_{r.rule_key}"))
    totals = flagged.groupBy().agg(*aggs)
    rows = F.array(*[F.struct(F.lit(r.rule_key).alias("rule_key"), F.col(f"e_{r.rule_key}").alias("error_count")) for r in split.additive])

    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch.select("total_count", F.inline(rows)).select("rule_key", "total_count", "error_count")
        out.write.mode("overwrite").parquet(f"{folder}/metrics")

    if split.additive:
        _run_available(spark, totals.writeStream.outputMode("complete").foreachBatch(write), f"{folder}/metrics_checkpoint")
    for r in split.duplicate:
        track_key_counts(stream.select(r.check_column), r.check_column, f"{folder}/dup_{r.rule_key}")


def current_rule_metrics(spark: SparkSession, rules: list[Rule], key_types: dict[str, T.DataType], folder: str, policy: str = "literal") -> DataFrame:
    """(rule_key, total_count, error_count, error_ratio, verdict) from the metrics tables."""
    split = split_rules(rules)
    schema = T.StructType(
        [T.StructField("rule_key", T.IntegerType()), T.StructField("total_count", T.LongType()), T.StructField("error_count", T.LongType())]
    )
    parts = []
    if split.additive and path_exists(spark, f"{folder}/metrics"):
        parts.append(spark.read.schema(schema).parquet(f"{folder}/metrics"))
    for r in split.duplicate:
        counts = current_key_counts(spark, r.check_column, key_types[r.check_column], f"{folder}/dup_{r.rule_key}")
        repeated = F.col(r.check_column).isNotNull() & (F.col("rows") > 1)
        parts.append(
            counts.agg(
                F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("total_count"),
                F.coalesce(F.sum(F.when(repeated, F.col("rows"))), F.lit(0)).cast("bigint").alias("error_count"),
            ).select(F.lit(r.rule_key).alias("rule_key"), "total_count", "error_count")
        )
    if not parts:
        return spark.createDataFrame([], "rule_key int, total_count bigint, error_count bigint, error_ratio double, verdict string")
    metrics = parts[0]
    for p in parts[1:]:
        metrics = metrics.unionByName(p)
    thresholds = spark.createDataFrame(
        [(r.rule_key, r.threshold) for r in split.additive + split.duplicate],
        T.StructType([T.StructField("rule_key", T.IntegerType()), T.StructField("threshold", T.DecimalType(12, 9))]),
    )
    j = metrics.join(thresholds, "rule_key")
    return j.select(
        "rule_key",
        "total_count",
        "error_count",
        error_ratio(F.col("error_count"), F.col("total_count")).alias("error_ratio"),
        verdict(F.col("error_count"), F.col("total_count"), F.col("threshold"), policy).alias("verdict"),
    )


# -------------------------------------------------------------------------- quarantine


REASON_NULL_ACCOUNT = "null_account"
REASON_UNKNOWN_ACCOUNT = "unknown_account"
REASON_BAD_CURRENCY = "bad_currency"
REASON_NULL_AMOUNT = "null_amount"


def with_reasons(stream: DataFrame, accounts: DataFrame, currencies: DataFrame) -> DataFrame:
    """The feed with ``reasons``: the sorted quarantine reasons that apply to each row."""
    flagged = with_membership_flag(stream, "account_id", accounts, "account_id", "__acct_bad")
    flagged = with_membership_flag(flagged, "currency", currencies, "AttributeValue", "__cur_bad")
    reasons = F.array_sort(
        F.filter(
            F.array(
                F.when(F.col("account_id").isNull(), F.lit(REASON_NULL_ACCOUNT)),
                F.when(F.col("account_id").isNotNull() & F.col("__acct_bad"), F.lit(REASON_UNKNOWN_ACCOUNT)),
                F.when(F.col("__cur_bad"), F.lit(REASON_BAD_CURRENCY)),
                F.when(F.col("amount").isNull(), F.lit(REASON_NULL_AMOUNT)),
            ),
            lambda x: x.isNotNull(),
        )
    )
    return flagged.withColumn("reasons", reasons).drop("__acct_bad", "__cur_bad")


def split_quarantine(stream: DataFrame, accounts: DataFrame, currencies: DataFrame, folder: str) -> None:
    """Deal the rows of the stream to the clean and the quarantined output under ``folder``.

    Each batch is read and judged once, and one write holds both of its outputs; a repeated batch
    replaces them both.  So every row is in exactly one of them, even if accounts or currencies
    change meanwhile.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = with_reasons(batch, accounts, currencies).withColumn("clean", F.size("reasons") == 0)
        tagged.write.mode("overwrite").partitionBy("clean").parquet(f"{folder}/rows/batch_id={batch_id}")

    _run_available(stream.sparkSession, stream.writeStream.foreachBatch(write), f"{folder}/checkpoint")


def clean_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The rows without any reason for quarantine, as they came."""
    return spark.read.parquet(f"{folder}/rows").where("clean = 'true'").drop("clean", "batch_id", "reasons")


def quarantined_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantined rows, each with its ``reasons``."""
    return spark.read.parquet(f"{folder}/rows").where("clean = 'false'").drop("clean", "batch_id")


# ---------------------------------------------------------------------- hourly windows


def track_hourly_quality(stream: DataFrame, accounts: DataFrame, event_time: str, lateness: str, folder: str) -> None:
    """Hourly event-time counts with a watermark; changed windows are logged per batch.

    Watermarks need an instant type, so a wall-clock (``timestamp_ntz``) event time is read as
    an instant in the session time zone and the window start is turned back into wall-clock
    time with the same zone (hour windows align the same way for whole-hour zones, e.g. UTC).
    """
    flagged = with_membership_flag(stream, "account_id", accounts, "account_id", "__acct_bad")
    is_wall_clock = isinstance(stream.schema[event_time].dataType, T.TimestampNTZType)
    flagged = flagged.withColumn("__event", F.col(event_time).cast("timestamp"))
    agg = (
        flagged.withWatermark("__event", lateness)
        .groupBy(F.window("__event", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("account_id").isNull()).alias("null_account_rows"),
            F.count_if(F.col("account_id").isNotNull() & F.col("__acct_bad")).alias("orphan_account_rows"),
        )
        .select(
            (F.col("w.start").cast("timestamp_ntz") if is_wall_clock else F.col("w.start")).alias("window_start"),
            "rows", "null_account_rows", "orphan_account_rows",
        )
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{folder}/log/batch_id={batch_id}")

    _run_available(stream.sparkSession, agg.writeStream.outputMode("update").foreachBatch(write), f"{folder}/checkpoint")


def current_hourly_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Latest logged counts per window (each update row holds the window's full count)."""
    log = spark.read.parquet(f"{folder}/log")
    latest = log.groupBy("window_start").agg(
        F.max_by(F.struct("rows", "null_account_rows", "orphan_account_rows"), F.col("batch_id")).alias("s")
    )
    return latest.select(
        "window_start",
        F.col("s.rows").cast("bigint").alias("rows"),
        F.col("s.null_account_rows").cast("bigint").alias("null_account_rows"),
        F.col("s.orphan_account_rows").cast("bigint").alias("orphan_account_rows"),
    )
