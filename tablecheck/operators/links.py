"""Finding links between tables by their values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Only columns of the same one of these types are compared.
LINKED_TYPES = (T.LongType, T.StringType)


def value_counts(name: str, df: DataFrame) -> DataFrame:
    """(table, column, kind, value, n) for every different value of the table's linkable columns,
    NULL included, from one scan.  A hot value leaves each task as one row."""
    fields = [f for f in df.schema.fields if isinstance(f.dataType, LINKED_TYPES)]
    cells = [
        F.struct(F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("kind"), df[f.name].cast("string").alias("value"))
        for f in fields
    ]
    rows = df.select(F.inline(F.array(*cells)))
    return rows.groupBy("column", "kind", "value").agg(F.count(F.lit(1)).alias("n")).withColumn("table", F.lit(name))


def discover_links(tables: dict[str, DataFrame]) -> DataFrame:
    """Each pair of columns that could be a foreign key and its parent, and how well it holds.

    A parent column has rows, no NULL and no value twice.  A link shares a value at least.
    Columns: child_table, child_column, parent_table, parent_column, distinct_values,
    matched_values, coverage, orphan_rows (non-NULL rows without a parent).
    """
    counts = reduce(DataFrame.unionByName, [value_counts(name, df) for name, df in tables.items()]).checkpoint()
    filled = F.col("value").isNotNull()
    columns = counts.groupBy("table", "column").agg(
        F.count_if(filled).alias("distinct_values"),
        F.coalesce(F.sum(F.when(filled, F.col("n"))), F.lit(0)).alias("rows"),
        F.bool_and(filled & (F.col("n") == 1)).alias("is_key"),
    ).checkpoint()
    keys = F.broadcast(columns.where("is_key").select("table", "column"))
    parents = counts.join(keys, ["table", "column"]).select(
        "kind", "value", F.col("table").alias("parent_table"), F.col("column").alias("parent_column")
    )
    children = counts.where(filled).select("kind", "value", "n", F.col("table").alias("child_table"), F.col("column").alias("child_column"))
    shared = (
        children.join(parents, ["kind", "value"])
        .where("child_table <> parent_table or child_column <> parent_column")
        .groupBy("child_table", "child_column", "parent_table", "parent_column")
        .agg(F.count(F.lit(1)).alias("matched_values"), F.sum("n").alias("matched_rows"))
    )
    sizes = F.broadcast(columns.select(F.col("table").alias("child_table"), F.col("column").alias("child_column"), "distinct_values", "rows"))
    return shared.join(sizes, ["child_table", "child_column"]).select(
        "child_table", "child_column", "parent_table", "parent_column", "distinct_values", "matched_values",
        (F.col("matched_values") / F.col("distinct_values")).alias("coverage"),
        (F.col("rows") - F.col("matched_rows")).alias("orphan_rows"),
    )
