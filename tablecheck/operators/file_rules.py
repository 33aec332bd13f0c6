"""Grading delivered files with the quality rules of their target table, before loading.

Fields are counted per file, column and value first, so that a value that fills a file's column
is one row; all rules then read those counts.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecheck.functions.delimited import clean_field, parse_fields, split_fields
from tablecheck.functions.metrics import error_ratio, verdict
from tablecheck.functions.text import INTEGER_PATTERN
from tablecheck.operators import checks
from tablecheck.operators.files import VALID, structure, with_table_name
from tablecheck.plans.rules import DUPLICATE, REFERENCE_TYPES, Rule
from tablecheck.session import small_table
from tablecheck.sources import landed
from tablecheck.sources.tables import TableSource

RULE_SCHEMA = T.StructType(
    [
        T.StructField("rule_key", T.IntegerType()),
        T.StructField("rule_type", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("check_column", T.StringType()),
        T.StructField("reference", T.IntegerType()),
        T.StructField("whole_numbers", T.BooleanType()),
        T.StructField("threshold", T.DecimalType(12, 9)),
    ]
)
_WHOLE = "decimal(38,0)"


def column_values(arrivals: DataFrame, lines: DataFrame, rules: DataFrame) -> DataFrame:
    """(file_id, table_name, check_column, value, n) for the columns that have rules, in
    structurally valid files.  A column that is named twice in a header is read at its first place."""
    valid = structure(arrivals, lines).where(F.col("structure") == VALID).select("file_id")
    named = with_table_name(arrivals.join(valid, "file_id", "left_semi")).select("file_id", "table_name", "delimiter")
    columns = rules.groupBy("table_name").agg(F.collect_set("check_column").alias("columns"))
    files = named.join(F.broadcast(columns), "table_name")
    first = lines.where(F.col("line_no") == landed.HEADER_LINE).join(files, "file_id")
    header = parse_fields(F.col("line"), F.col("delimiter"))
    at = F.transform("columns", lambda c: F.struct(c.alias("check_column"), F.array_position(header, c).cast("int").alias("place")))
    layouts = first.select("file_id", "table_name", "delimiter", F.filter(at, lambda x: x["place"] > 0).alias("places"))
    layouts = F.broadcast(layouts) if landed.few_files(arrivals) else layouts
    data = lines.where(F.col("line_no") > landed.HEADER_LINE).join(layouts, "file_id")
    data = data.select("file_id", "table_name", "places", split_fields(F.col("line"), F.col("delimiter")).alias("fields"))
    cells = data.select("file_id", "table_name", "fields", F.inline("places"))
    value = clean_field(F.get("fields", F.col("place") - 1)).alias("value")
    return cells.groupBy("file_id", "table_name", "check_column", value).agg(F.count(F.lit(1)).alias("n"))


def whole_number(text: Column) -> Column:
    """An integer as plain digits, so that '+07' and '7' compare as equal; else NULL."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(_WHOLE).cast("string"))


def grade_files(
    spark: SparkSession, arrivals: DataFrame, lines: DataFrame, rules: list[Rule], source: TableSource, policy: str = "literal"
) -> DataFrame:
    """(file_id, rule_key, rule_type, table_name, column_name, total_count, error_count, error_ratio,
    verdict) for each structurally valid file and each rule on a column that its header names.

    Counts are over the file's own rows: duplicates count within it, and nothing is filled.
    Values and keys come from the tables of ``source``.  Text must match exactly; against a
    column of whole numbers, an optional sign and digits match as a number.
    """
    rules = [r for r in rules if r.runnable]
    references = sorted({(r.reference_table, r.reference_column) for r in rules if r.rule_type in REFERENCE_TYPES})
    keys, whole = [], {}
    for i, (table, column) in enumerate(references):
        ref = source.read(table)
        whole[table, column] = isinstance(ref.schema[column].dataType, T.IntegralType)
        text = ref[column].cast(_WHOLE).cast("string") if whole[table, column] else ref[column].cast("string")
        keys.append(ref.select(F.lit(i).alias("reference"), text.alias("key")).where("key is not null").distinct())
    rows = []
    for r in rules:
        name = (r.reference_table, r.reference_column)
        i = references.index(name) if r.rule_type in REFERENCE_TYPES else None
        rows.append((r.rule_key, r.rule_type, r.table_name, r.column_name, r.check_column, i, whole.get(name, False), Decimal(r.threshold)))
    table = small_table(spark, rows, RULE_SCHEMA)
    found = column_values(arrivals, lines, table).join(F.broadcast(table), ["table_name", "check_column"])
    key = F.when(F.col("whole_numbers"), whole_number(F.col("value"))).otherwise(F.col("value"))
    found = found.withColumn("key", F.when(F.col("reference").isNotNull(), key))
    if keys:
        known = keys[0]
        for k in keys[1:]:
            known = known.unionByName(k)
        known = known.withColumn("known", F.lit(True)).checkpoint()
        known = F.broadcast(known) if checks.is_small(known, checks.BROADCAST_MAX_KEYS) else known
        found = found.join(known, ["reference", "key"], "left")
    else:
        found = found.withColumn("known", F.lit(None).cast("boolean"))
    wrong = (
        F.when(F.col("reference").isNotNull(), F.col("known").isNull())
        .when(F.col("rule_type") == DUPLICATE, F.col("value").isNotNull() & (F.col("n") > 1))
        .otherwise(F.col("value").isNull())
    )
    labels = ["rule_key", "rule_type", "table_name", "column_name", "threshold"]
    counts = found.groupBy("file_id", *labels).agg(
        F.sum("n").alias("total_count"), F.coalesce(F.sum(F.when(wrong, F.col("n"))), F.lit(0)).cast("bigint").alias("error_count")
    )
    errors, total = F.col("error_count"), F.col("total_count")
    return counts.select(
        "file_id", *labels[:4], "total_count", "error_count",
        error_ratio(errors, total).alias("error_ratio"), verdict(errors, total, F.col("threshold"), policy).alias("verdict"),
    )
