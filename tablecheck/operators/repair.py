"""Typed NULL repair with staged, verified writes.

A repair never updates its input in place.  The filled table is written to a new
destination and verified (same row count, no NULL left in the columns); only then is the
table name re-pointed to the new copy (``sources.current``).  Writing over a path that the same plan
reads would delete the data before it is read, so such a destination is refused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablecheck.functions.text import convert_text
from tablecheck.session import path_exists, write_marker

VERIFIED_MARKER = "_VERIFIED"


class RepairError(RuntimeError):
    pass


def fill_value(fill_text: str, type_name: str):
    """The default as a typed literal Column; raises when it does not convert."""
    return convert_text(F.lit(fill_text), type_name)


def null_fill(df: DataFrame, column: str, fill_text: str) -> DataFrame:
    """``df`` with NULL cells of ``column`` replaced by ``fill_text`` converted to the column type.

    Only NULL cells change: empty strings, blanks and NaN stay as they are.  The column keeps
    its position, name and type; filling twice gives the same table.
    """
    type_name = df.schema[column].dataType.simpleString()
    value = fill_value(fill_text, type_name)
    filled = F.coalesce(df[column], value).alias(column)
    return df.select(*[filled if c == column else df[c] for c in df.columns])


def _norm(path: str) -> str:
    p = path.rstrip("/")
    for prefix in ("file://", "file:"):
        if p.startswith(prefix):
            p = p[len(prefix):]
    return p


def refuse_self_overwrite(df: DataFrame, destination: str, extra_sources: list[str] | None = None) -> None:
    dest = _norm(destination)
    for src in [*df.inputFiles(), *(extra_sources or [])]:
        s = _norm(src)
        if s == dest or s.startswith(dest + "/") or dest.startswith(s + "/"):
            raise RepairError(f"refusing to write {destination}: the plan reads {src}")


def staged_write(df: DataFrame, destination: str, sources: list[str] | None = None, overwrite_stage: bool = False) -> DataFrame:
    """Write ``df`` as parquet to ``destination`` and return the written table.

    The destination must not be read by ``df``'s own plan.  ``overwrite_stage`` allows
    replacing an earlier unverified staging attempt at the same destination.
    """
    refuse_self_overwrite(df, destination, sources)
    df.write.mode("overwrite" if overwrite_stage else "errorifexists").parquet(destination)
    return df.sparkSession.read.parquet(destination)


def mark_verified(spark: SparkSession, destination: str) -> None:
    write_marker(spark, f"{destination}/{VERIFIED_MARKER}", "ok")


def is_verified(spark: SparkSession, destination: str) -> bool:
    return path_exists(spark, f"{destination}/{VERIFIED_MARKER}")


def fill_table(spark: SparkSession, df: DataFrame, fills: dict[str, str], destination: str, expected_rows: int) -> str:
    """Write ``df`` to ``destination`` with the NULL cells of several columns filled.

    ``fills`` maps columns to default texts.  The table is written once, whatever the number
    of columns.  Rows and NULL cells left are counted as they are written
    (``DataFrame.observe``), so verification costs no second scan.  A verified copy is reused.
    """
    if is_verified(spark, destination):
        return destination
    refuse_self_overwrite(df, destination)
    filled = df
    for column, text in fills.items():
        filled = null_fill(filled, column, text)
    seen = Observation("filled_table")
    left = [F.count_if(filled[c].isNull()).alias(f"nulls_{i}") for i, c in enumerate(fills)]
    filled.observe(seen, F.count(F.lit(1)).alias("n"), *left).write.mode("overwrite").parquet(destination)
    found = seen.get
    nulls = {c: found[f"nulls_{i}"] for i, c in enumerate(fills)}
    if found["n"] != expected_rows or any(nulls.values()):
        raise RepairError(f"fills not verified: {found['n']} rows (expected {expected_rows}), NULLs left: {nulls}")
    mark_verified(spark, destination)
    return destination
