"""Picks the most frequent entries of large tables of counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Counts are compared by their eighth powers of two, about 9 % apart.
_STEPS = 8


def most_frequent(counts: DataFrame, column: str, most: int) -> DataFrame:
    """The rows with the largest values in ``column``, at most ``most`` of them.

    Rows with about the same count stay or go together, so the result may be smaller.  A
    small histogram of the counts gives the limit; nothing is sorted or gathered.
    """
    step = F.floor(F.log2(column) * _STEPS)
    sizes = counts.groupBy(step.alias("step")).count().collect()
    limit, total = None, 0
    for row in sorted(sizes, key=lambda r: -r["step"]):
        total += row["count"]
        if total > most:
            break
        limit = row["step"]
    return counts.where(F.lit(False) if limit is None else step >= limit)
