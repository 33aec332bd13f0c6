"""Quality rules for texts, as one projection of built-in Spark expressions.

Each measure is a column expression over a text's words or lines.  THRESHOLDS says within
which range a good text lies; the table is compiled into the projection that applies it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Short function words of the languages in use (English, German, French, Spanish).
STOP_WORDS = (
    "a and are as at be by for from in is it of on or that the this to was with "
    "das dem den der des die ein eine ist nicht und von zu "
    "dans de du en est et la le les que un une "
    "al con el los las no por se su y"
).split()

#: Measure: (least, most) that a good text has; None means no limit.
THRESHOLDS: dict[str, tuple[float | None, float | None]] = {
    "mean_word_chars": (2.0, 14.0),
    "symbols_per_word": (None, 0.25),
    "stop_word_share": (0.02, None),
    "duplicate_line_share": (None, 0.4),
}
LEAST_WORDS = 20
#: Most words, in percent, that may lie in repeated runs of RUN_WORDS words.
REPEAT_PERCENT = 30
RUN_WORDS = 8

_SPACES = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column) -> Column:
    """How many words lie in runs of RUN_WORDS words that the text has twice or more."""
    runs = F.transform(
        F.sequence(F.lit(1), F.size(words) - (RUN_WORDS - 1)),
        lambda i: F.xxhash64(F.slice(words, i, RUN_WORDS)),
    )

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        places = let(
            placed,
            lambda p: F.transform(
                F.filter(
                    p,
                    lambda x, k: F.get(p, k - 1)["h"].eqNullSafe(x["h"]) | F.get(p, k + 1)["h"].eqNullSafe(x["h"]),
                ),
                lambda x: x["i"],
            ),
        )
        # Runs that overlap count their words once.
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        return F.aggregate(
            F.sort_array(places),
            start,
            lambda a, i: F.struct(
                (i + RUN_WORDS).alias("end"), (a["n"] + i + RUN_WORDS - F.greatest(i, a["end"])).alias("n")
            ),
            lambda a: a["n"],
        )

    count = let(runs, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(words) > RUN_WORDS, count).otherwise(0)


def measure(documents: DataFrame) -> DataFrame:
    """doc_id, the counts that the rules need, and the measures in THRESHOLDS, for each row."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, _SPACES), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    stops = F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS)))
    n, n_lines = F.greatest("n_words", F.lit(1)), F.greatest(F.size("lines"), F.lit(1))
    return (
        documents.select("doc_id", text.alias("text"), words.alias("words"), lines.alias("lines"))
        .select(
            "doc_id",
            "words",
            "lines",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.regexp_replace("text", _SPACES, "")).cast("long").alias("word_chars"),
            (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        )
        .select(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            (F.col("word_chars") / n).alias("mean_word_chars"),
            (F.col("n_symbols") / n).alias("symbols_per_word"),
            (stops / n).alias("stop_word_share"),
            (F.col("n_dup_lines") / n_lines).alias("duplicate_line_share"),
        )
    )


def compile_rules(thresholds: dict[str, tuple[float | None, float | None]]) -> Column:
    """One condition that holds if every measure lies within its range."""
    tests = [F.col(name) >= least for name, (least, _) in thresholds.items() if least is not None]
    tests += [F.col(name) <= most for name, (_, most) in thresholds.items() if most is not None]
    return reduce(lambda a, b: a & b, tests, F.lit(True))


def judge(documents: DataFrame, thresholds: dict[str, tuple[float | None, float | None]] = THRESHOLDS) -> DataFrame:
    """One row for each document: its measures, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than LEAST_WORDS words, or more than REPEAT_PERCENT of them in
    repeated runs.  ``kept``: not so, and within all thresholds.  A null text has no words,
    and so fails.  Whole texts are measured.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > REPEAT_PERCENT * F.col("n_words"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return measure(documents).select(
        *first, failed.alias("base_failed"), (~failed & compile_rules(thresholds)).alias("kept"), *thresholds
    )
