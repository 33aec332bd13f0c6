"""Typed tables against the data dictionary.

Presence and type are decided from each table's schema (no scan).  NOT NULL columns of a
table are counted in one aggregate scan per table; the dictionary is a bounded control
table and is collected to plan those scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecheck.operators import checks
from tablecheck.operators.files import MISSING_COLUMN, NULL_IN_REQUIRED, WRONG_TYPE, dictionary_columns
from tablecheck.operators.profile import union_all

# Dictionary type names and the one Spark type each accepts exactly.
DICTIONARY_TYPES = {"integer": "int", "string": "string", "float": "float"}

MAX_DICTIONARY_ROWS = 1_000_000

FINDING_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("finding", T.StringType()),
        T.StructField("error_count", T.LongType()),
    ]
)


def validate_tables(spark: SparkSession, tables: dict[str, DataFrame], dictionary: DataFrame) -> DataFrame:
    """(table_name, column_name, finding, error_count) for each dictionary row of the tables."""
    entries = (
        dictionary_columns(dictionary)
        .where(F.col("table_name").isin(list(tables)))
        .orderBy("table_name", "column_name")
        .limit(MAX_DICTIONARY_ROWS + 1)
        .collect()
    )
    if len(entries) > MAX_DICTIONARY_ROWS:
        raise ValueError("dictionary too large to plan")
    static_rows = []
    null_checks: dict[str, list[str]] = {}
    for e in entries:
        schema = {f.name: f.dataType.simpleString() for f in tables[e["table_name"]].schema.fields}
        col = e["column_name"]
        if col not in schema:
            static_rows.append((e["table_name"], col, MISSING_COLUMN, None))
            continue
        wanted = DICTIONARY_TYPES.get(e["data_type"]) if e["data_type"] is not None else None
        if wanted is not None and schema[col] != wanted:
            static_rows.append((e["table_name"], col, WRONG_TYPE, None))
        if e["not_null"]:
            null_checks.setdefault(e["table_name"], []).append(col)
    parts = [spark.createDataFrame(static_rows, FINDING_SCHEMA)]
    for name, cols in null_checks.items():
        agg = checks.null_metrics(tables[name], cols)
        rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"nulls_{i}").alias("error_count")) for i, c in enumerate(cols)])
        parts.append(
            agg.select(F.lit(name).alias("table_name"), F.inline(rows))
            .where(F.col("error_count") > 0)
            .select("table_name", "column_name", F.lit(NULL_IN_REQUIRED).alias("finding"), F.col("error_count").cast("bigint"))
        )
    return union_all(parts)
