"""Column expressions for error ratios and threshold verdicts.

Verdicts compare the ratio errors/total with a threshold exactly.  Thresholds are fractions
held as ``decimal(12,9)``; the comparison is done as ``errors`` against ``threshold * total``
in decimal arithmetic, so 1 error in 10 rows equals a threshold of 0.1 exactly, which a
floating-point ratio would not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PASS = "Pass"
PARTIAL = "Partially Pass"
FAIL = "Fail"

# Order used to pick the worst verdict of several rules.
VERDICT_RANK = {PASS: 0, PARTIAL: 1, FAIL: 2}

THRESHOLD_TYPE = "decimal(12,9)"
_COUNT_DEC = "decimal(20,0)"


def error_ratio(errors: Column, total: Column) -> Column:
    """errors / total as a double, and 0.0 for an empty table."""
    return F.when(total > 0, errors.cast("double") / total.cast("double")).otherwise(F.lit(0.0))


def as_threshold(value: Column) -> Column:
    """A threshold column as ``decimal(12,9)``.

    Floating-point inputs go through their shortest text form, so a 32-bit 0.1 becomes
    exactly 0.1 rather than 0.100000001.
    """
    return F.when(value.isNull(), F.lit(None)).otherwise(value.cast("string")).cast(THRESHOLD_TYPE)


def _compare(errors: Column, total: Column, threshold: Column) -> tuple[Column, Column]:
    """(ratio = threshold, ratio < threshold), evaluated exactly; the ratio is 0 when total is 0."""
    t = threshold.cast(THRESHOLD_TYPE)
    e = errors.cast(_COUNT_DEC)
    n = total.cast(_COUNT_DEC)
    scaled = t * n
    equal = F.when(total > 0, e == scaled).otherwise(t == F.lit(0).cast(THRESHOLD_TYPE))
    below = F.when(total > 0, e < scaled).otherwise(t > F.lit(0).cast(THRESHOLD_TYPE))
    return equal, below


def above_threshold(errors: Column, total: Column, threshold: Column) -> Column:
    """Whether errors / total is above the threshold, compared exactly; never with no rows."""
    equal, below = _compare(errors, total, threshold)
    return (total > 0) & ~equal & ~below


def verdict_literal(errors: Column, total: Column, threshold: Column) -> Column:
    """The job's own grading: Pass when the ratio equals the threshold, Partially Pass when
    it lies strictly between 0 and the threshold, Fail otherwise (so 0 errors under a
    positive threshold fail)."""
    equal, below = _compare(errors, total, threshold)
    positive = (errors > 0) & (total > 0)
    return (
        F.when(equal, F.lit(PASS))
        .when(positive & below, F.lit(PARTIAL))
        .otherwise(F.lit(FAIL))
    )


def verdict_monotone(errors: Column, total: Column, threshold: Column) -> Column:
    """Grading under which fewer errors never give a worse verdict: Pass with no errors,
    Partially Pass up to and including the threshold, Fail above it."""
    equal, below = _compare(errors, total, threshold)
    clean = (errors == 0) | (total == 0)
    return (
        F.when(clean, F.lit(PASS))
        .when(equal | below, F.lit(PARTIAL))
        .otherwise(F.lit(FAIL))
    )


def verdict(errors: Column, total: Column, threshold: Column, policy: str = "literal") -> Column:
    if policy == "literal":
        return verdict_literal(errors, total, threshold)
    if policy == "monotone":
        return verdict_monotone(errors, total, threshold)
    raise ValueError(f"unknown verdict policy {policy!r}")


def verdict_rank(v: Column) -> Column:
    """Numeric rank of a verdict, higher is worse; NULL for NULL."""
    expr = F.when(v == PASS, F.lit(0)).when(v == PARTIAL, F.lit(1)).when(v == FAIL, F.lit(2))
    return expr


def rank_to_verdict(rank: Column) -> Column:
    return (
        F.when(rank == 0, F.lit(PASS)).when(rank == 1, F.lit(PARTIAL)).when(rank == 2, F.lit(FAIL))
    )
