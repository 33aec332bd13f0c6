"""Answers questions on token counts from an exact histogram of encoded lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablecheck.llm.bpe import Automaton, encode_texts, load_automaton

#: Lengths are summed in blocks of so many, so that no task sorts the whole histogram.
BLOCK_LENGTHS = 4096


def length_histogram(documents: DataFrame, automaton: Automaton) -> DataFrame:
    """(length, n_documents): how many documents encode to each number of tokens.

    A null or empty text has length 0.  An empty table gives an empty histogram.
    """
    encoded = encode_texts(documents.select("text"), automaton)
    return encoded.groupBy(F.expr("cast(octet_length(token_ids) div 4 as long)").alias("length")).agg(
        F.count("*").alias("n_documents")
    )


def context_limits(histogram: DataFrame) -> DataFrame:
    """What every context limit keeps, one row for each length that occurs.

    With documents cut to ``length`` tokens: ``documents_at_least`` reach the limit,
    ``tokens_kept`` are left of all ``tokens_total``, and ``share_within`` of the documents
    fit whole (the smallest length with a share of q or more is their q-quantile).

    All answers come from sums over the longer lengths, first within a block of lengths and
    then over blocks.
    """
    blocks = F.floor(F.col("length") / BLOCK_LENGTHS)
    counts = histogram.select("length", "n_documents", blocks.alias("block")).withColumn(
        "tokens", F.col("length") * F.col("n_documents")
    )
    beyond = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    sums = counts.groupBy("block").agg(F.sum("n_documents").alias("docs"), F.sum("tokens").alias("toks"))
    sums = sums.select(
        "block",
        F.coalesce(F.sum("docs").over(beyond), F.lit(0)).alias("docs_beyond"),
        F.coalesce(F.sum("toks").over(beyond), F.lit(0)).alias("toks_beyond"),
    )
    total = counts.agg(F.sum("n_documents").alias("documents_total"), F.sum("tokens").alias("tokens_total"))
    here = Window.partitionBy("block").orderBy(F.desc("length"))
    at_least = F.sum("n_documents").over(here) + F.col("docs_beyond")
    longer = F.sum("tokens").over(here) + F.col("toks_beyond")
    return (
        counts.join(F.broadcast(sums), "block")  # one row for each BLOCK_LENGTHS lengths
        .select("length", "n_documents", at_least.alias("documents_at_least"), longer.alias("tokens_at_least"))
        .join(F.broadcast(total))  # one row
        .select(
            "length",
            "n_documents",
            "documents_at_least",
            (
                F.col("tokens_total") - F.col("tokens_at_least") + F.col("length") * F.col("documents_at_least")
            ).alias("tokens_kept"),
            "tokens_total",
            (1 - (F.col("documents_at_least") - F.col("n_documents")) / F.col("documents_total")).alias("share_within"),
        )
    )


def token_count_report(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """``context_limits`` of the documents as the given tokenizer file encodes them."""
    histogram = length_histogram(documents, load_automaton(tokenizer_path)).checkpoint()
    return context_limits(histogram)
