"""Finds benchmark passages in documents, and drops documents that repeat them.

Every run of WINDOW_WORDS words of a benchmark item is a window.  The hashes of all windows
go to every task, which looks up each run of words of its documents and compares the words
of those that match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecheck.llm.words import PUNCTUATION, Splitter, pieces, windows

WINDOW_WORDS = 13
#: A document is contaminated if one in so many of its words lies in benchmark passages.
ONE_WORD_IN = 20
#: Benchmark text that is sent to the tasks at once.  A larger benchmark takes more passes.
PASS_BYTES = 64 << 20

_FILTER_BITS = 22


@dataclass
class WindowTable:
    """The windows of some items that have ``width`` words each, by ascending hash."""

    width: int
    hashes: np.ndarray
    words: np.ndarray  # a row of word hashes for each window
    items: list[list[int]]  # positions in the list of item ids, for each window
    maybe: np.ndarray  # whether any hash begins with these bits

    def find(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(first word, window) of every run of words equal to a window, within one document."""
        found = windows(words, self.width)
        at = np.flatnonzero(self.maybe[found >> np.uint64(64 - _FILTER_BITS)])
        window = np.minimum(np.searchsorted(self.hashes, found[at]), len(self.hashes) - 1)
        ends = bounds[np.searchsorted(bounds, at, side="right")] if len(at) else at
        same = (self.hashes[window] == found[at]) & (at + self.width <= ends)
        at, window = at[same], window[same]
        for k in range(self.width):
            same = words[at + k] == self.words[window, k]
            at, window = at[same], window[same]
        return at, window


def window_tables(texts: pa.Array) -> list[WindowTable]:
    """All windows of the items.  An item of fewer words is one window; one of none has none."""
    held: dict[int, dict[int, tuple[np.ndarray, list[int]]]] = {}
    for words in Splitter(PUNCTUATION).split(texts):
        for i in range(len(words)):
            own = words.hashes[words.bounds[i] : words.bounds[i + 1]]
            width = min(WINDOW_WORDS, len(own))
            if width:
                for k, h in enumerate(windows(own, width).tolist()):
                    items = held.setdefault(width, {}).setdefault(h, (own[k : k + width], []))[1]
                    if not items or items[-1] != words.first + i:
                        items.append(words.first + i)
    tables = []
    for width, found in held.items():
        hashes = np.array(sorted(found), dtype=np.uint64)
        maybe = np.zeros(1 << _FILTER_BITS, dtype=bool)
        maybe[hashes >> np.uint64(64 - _FILTER_BITS)] = True
        rows = [found[h] for h in hashes.tolist()]
        tables.append(WindowTable(width, hashes, np.array([w for w, _ in rows]), [i for _, i in rows], maybe))
    return tables


def find_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document: what it repeats of the benchmark.

    Columns: doc_id; ``n_words``; ``passages``, the (first, last) word positions, counted from
    0, of each unbroken run of words inside windows; ``items``, the distinct item_id values
    whose windows occur, ascending.  A null text has no words.  An item without an item_id
    marks passages but is not listed.  Rows of ``documents`` stay as they are.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // PASS_BYTES) or 1
    found = documents.select("doc_id", "text").withColumns(
        {
            "n_words": F.lit(0).cast("long"),
            "passages": F.array().cast("array<struct<first:long,last:long>>"),
            "items": F.array().cast("array<long>"),
        }
    )
    for k in range(passes):
        part = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k)
        rows = part.select(F.col("item_id").cast("long").alias("item_id"), "text").toArrow().combine_chunks()
        tables = window_tables(pa.chunked_array(rows.column("text"), pa.string()).combine_chunks())
        shared = documents.sparkSession.sparkContext.broadcast((rows.column("item_id").to_pylist(), tables))
        found = found.mapInArrow(_scan(shared), found.schema)
        if k + 1 < passes:
            found = found.checkpoint()
    return found.drop("text")


def _scan(shared):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, tables = shared.value
        splitter = Splitter(PUNCTUATION)
        for batch in batches:
            for piece in pieces(batch):
                for words in splitter.split(piece.column("text")):
                    yield _merged(piece.slice(words.first, len(words)), words, ids, tables)

    return rows


def _merged(piece: pa.RecordBatch, words, ids: list[int | None], tables: list[WindowTable]) -> pa.RecordBatch:
    """The piece with this pass's passages and items added to those of earlier passes."""
    change = np.zeros(len(words.hashes) + 1, dtype=np.int32)
    items: dict[int, set[int]] = {}
    for table in tables:
        at, window = table.find(words.hashes, words.bounds)
        np.add.at(change, at, 1)
        np.add.at(change, at + table.width, -1)
        owners = np.searchsorted(words.bounds, at, side="right") - 1
        for doc, w in set(zip(owners.tolist(), window.tolist())):
            items.setdefault(doc, set()).update(ids[i] for i in table.items[w] if ids[i] is not None)
    all_passages, all_items = piece.column("passages").to_pylist(), piece.column("items").to_pylist()
    for doc, spans in enumerate(all_passages):
        for span in spans:
            change[words.bounds[doc] + span["first"]] += 1
            change[words.bounds[doc] + span["last"] + 1] -= 1
    hit = np.cumsum(change[:-1]) > 0
    for doc in np.unique(np.searchsorted(words.bounds, np.flatnonzero(hit), side="right") - 1).tolist():
        edges = np.diff(np.concatenate(([0], hit[words.bounds[doc] : words.bounds[doc + 1]], [0])).astype(np.int8))
        starts, ends = np.flatnonzero(edges > 0).tolist(), np.flatnonzero(edges < 0).tolist()
        all_passages[doc] = [{"first": a, "last": b - 1} for a, b in zip(starts, ends)]
        all_items[doc] = sorted(items.get(doc, set()).union(all_items[doc]))
    schema = piece.schema
    made = {
        "n_words": np.diff(words.bounds),
        "passages": all_passages,
        "items": all_items,
    }
    return pa.record_batch(
        [pa.array(made[f.name], f.type) if f.name in made else piece.column(f.name) for f in schema], schema=schema
    )


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: how many words lie in benchmark passages, and whether that is too many.

    ``items_sha256`` is a digest of the item ids, sorted as strings and joined by commas.
    """
    n_hit = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["last"] - p["first"] + 1)
    names = F.array_sort(F.col("items").cast("array<string>"))
    return (
        find_passages(documents, benchmark)
        .withColumn("n_hit", n_hit)
        .select(
            "doc_id",
            "n_words",
            "n_hit",
            F.size("items").cast("long").alias("n_items"),
            F.sha2(F.array_join(names, ",").cast("binary"), 256).alias("items_sha256"),
            ((F.col("n_hit") > 0) & (F.col("n_hit") * ONE_WORD_IN >= F.col("n_words"))).alias("contaminated"),
        )
    )
