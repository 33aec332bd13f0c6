"""Approximate checks for very large tables.

* ``approx_distinct`` - HyperLogLog++ (``approx_count_distinct``) per column in one pass;
  sketches merge map-side, nothing but the sketches is shuffled.
* ``sample_fraction`` - the Bernoulli sampling fraction that keeps an estimated error ratio
  within max(5 % of it, 0.0005) with probability 99 %, so small tables are read exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows a Bernoulli sample needs so that an error ratio estimate stays within
# max(5 % relative, 0.0005 absolute) at 99 % confidence, with a safety factor of 2.
SAMPLE_ROWS_FOR_BOUND = 600_000


def approx_distinct(df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """(column_name, approx_distinct) for every column: distinct non-NULL values, NaN once.

    ``rsd`` 0.02 gives 4096 registers per column (standard error about 1.6 %), so each
    estimate is within 5 % of the exact count with probability above 99 %.
    """
    aggs = []
    for i, f in enumerate(df.schema.fields):
        c = df[f.name]
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(F.isnan(c), F.lit(float("nan")).cast(f.dataType)).otherwise(c)
        aggs.append(F.approx_count_distinct(c, rsd).alias(f"d_{i}"))
    row = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"d_{i}").cast("bigint").alias("approx_distinct")) for i, f in enumerate(df.schema.fields)])
    return df.agg(*aggs).select(F.inline(row))


def sample_fraction(rows: int, target: int = SAMPLE_ROWS_FOR_BOUND) -> float:
    """Bernoulli fraction for a table of ``rows`` rows; 1.0 (exact) for small tables."""
    if rows <= target:
        return 1.0
    return target / rows
