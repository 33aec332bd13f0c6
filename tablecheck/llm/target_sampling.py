"""Draws the documents that look most like a target set, by importance resampling.

Every run of one to three words is a feature, and features fall into BUCKETS buckets.  A
bucket that is more frequent in the target texts than in the corpus speaks for a document, by
the logarithm of that ratio.  A document's weight is the sum over its features; with a random
number of its own added, the highest scores are a sample drawn in proportion to the weights.

Lines repeat, within documents and between them, and a line end is a word end.  So texts are
cut into lines, the features inside each different line of a batch of documents are computed
once and count as often as the line occurs, and features that run over a line end are added
for each document.  A batch is as much as a task holds: bringing equal lines of the whole
corpus together would send nearly every text through a shuffle to save few of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablecheck.llm.crc import checksums, joined
from tablecheck.llm.words import PUNCTUATION

BUCKETS = 10_000
#: Documents of fewer words are not drawn.
LEAST_WORDS = 20
DRAWN_PERCENT = 5
#: Another number here draws another sample.
SEED = 42
#: Gains and scores are whole numbers of so many parts.
SCALE = 1000
#: Bytes of different lines whose features are computed at a time.
RUN_BYTES = 4 << 20

_SPACE = checksums(np.array([0x20], dtype=np.uint8), np.array([0]), np.array([1]))[0]


class Segments:
    """The lines of some documents, and the buckets of the features in them."""

    def __init__(self, texts: pa.Array):
        lines = pc.split_pattern(pc.ascii_lower(texts.cast(pa.large_string()).fill_null("")), "\n")
        encoded = lines.flatten().dictionary_encode()
        #: For each line in order, its document and its number among the different lines.
        self.document = np.repeat(np.arange(len(texts)), pc.list_value_length(lines).to_numpy())
        self.line = encoded.indices.to_numpy()
        self._texts = encoded.dictionary.cast(pa.large_binary())
        n = len(self._texts)
        self.n_words = np.zeros(n, dtype=np.int64)
        #: Checksums and lengths of each line's first two and last two words, or of all up to four.
        self._crcs, self._lengths = np.zeros((n, 4), dtype=np.uint32), np.zeros((n, 4), dtype=np.int64)

    def inside(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(line, bucket) of every feature inside a line, once for each different line."""
        sizes = np.cumsum(pc.binary_length(self._texts).to_numpy() + 1)
        first = 0
        while first < len(sizes):
            done = sizes[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(sizes, done + RUN_BYTES, side="right")))
            yield from self._run(first, self._texts.slice(first, last - first))
            first = last

    def _run(self, first: int, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        data = np.frombuffer(b"\n".join(texts.to_pylist()), dtype=np.uint8)
        edges = np.diff(np.concatenate(([False], ~PUNCTUATION[data], [False])).astype(np.int8))
        starts, ends = np.flatnonzero(edges > 0), np.flatnonzero(edges < 0)
        line = np.searchsorted(np.flatnonzero(data == 0x0A), starts)
        crc, length = checksums(data, starts, ends), ends - starts
        counts = np.bincount(line, minlength=len(texts))
        self.n_words[first : first + len(texts)] = counts

        begins = np.cumsum(counts) - counts
        for k in range(4):
            # The last two of a long line; a short one keeps its words in place.
            at = begins + np.where((counts > 4) & (k > 1), counts - 4 + k, k)
            some = np.flatnonzero(k < counts)
            self._crcs[first + some, k], self._lengths[first + some, k] = crc[at[some]], length[at[some]]

        yield first + line, crc % BUCKETS
        for width, grams in enumerate(_joined_words(crc, length), 2):
            same = np.flatnonzero(line[: len(grams)] == line[width - 1 :])
            yield first + line[same], grams[same] % BUCKETS

    def across(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(document, bucket) of every feature that runs over a line end.  Call inside() first."""
        kept = np.minimum(self.n_words[self.line], 4)
        place = np.repeat(np.arange(len(self.line)), kept)
        k = np.arange(len(place)) - np.repeat(np.cumsum(kept) - kept, kept)
        crc, length = self._crcs[self.line[place], k], self._lengths[self.line[place], k]
        document = self.document[place]
        for width, grams in enumerate(_joined_words(crc, length), 2):
            own, last = slice(0, len(grams)), slice(width - 1, None)
            some = np.flatnonzero((document[own] == document[last]) & (place[own] != place[last]))
            yield document[some], grams[some] % BUCKETS


def _joined_words(crc: np.ndarray, length: np.ndarray) -> Iterator[np.ndarray]:
    """Checksums of every two consecutive words, and of every three, joined by spaces."""
    grams = crc
    for width in (2, 3):
        if len(crc) < width:
            return
        spaced = joined(grams[: len(crc) - width + 1], _SPACE, np.ones(1, dtype=np.int64))
        grams = joined(spaced, crc[width - 1 :], length[width - 1 :])
        yield grams


def bucket_counts(texts: DataFrame) -> list[int]:
    """How many features of all texts fall into each bucket."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS)
        for batch in batches:
            segments = Segments(batch.column("text"))
            times = np.bincount(segments.line, minlength=len(segments.n_words))
            for line, bucket in segments.inside():
                total += np.bincount(bucket, weights=times[line], minlength=BUCKETS)
            for _, bucket in segments.across():
                total += np.bincount(bucket, minlength=BUCKETS)
        yield pa.record_batch({"bucket": np.arange(BUCKETS), "n": total.astype(np.int64)})

    counted = texts.select("text").mapInArrow(rows, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = {row["bucket"]: row["n"] for row in counted.collect()}
    return [found.get(b, 0) for b in range(BUCKETS)]


def bucket_gains(corpus: list[int], target: list[int]) -> np.ndarray:
    """What a feature of each bucket adds to a weight, in parts of SCALE, rounded down."""
    all_corpus, all_target = sum(corpus) + BUCKETS, sum(target) + BUCKETS
    return np.array(
        [
            math.floor(SCALE * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
            for s, t in zip(corpus, target, strict=True)
        ],
        dtype=np.float64,
    )


def target_weights(documents: DataFrame, target: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of each row of ``documents``, by the texts of ``target``."""
    gains = bucket_gains(bucket_counts(documents), bucket_counts(target))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segments, n = Segments(batch.column("text")), batch.num_rows
            by_line = np.zeros(len(segments.n_words))
            for line, bucket in segments.inside():
                by_line += np.bincount(line, weights=gains[bucket], minlength=len(by_line))
            weight = np.bincount(segments.document, weights=by_line[segments.line], minlength=n)
            for document, bucket in segments.across():
                weight += np.bincount(document, weights=gains[bucket], minlength=n)
            words = np.bincount(segments.document, weights=segments.n_words[segments.line], minlength=n).astype(np.int64)
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_words": words,
                    "n_features": sum(np.maximum(words - k, 0) for k in range(3)),
                    "weight": weight.astype(np.int64),
                }
            )

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(rows, "doc_id long, n_words long, n_features long, weight long")


def draw_like_target(documents: DataFrame, target: DataFrame) -> DataFrame:
    """One row (doc_id, n_features, weight, score, rank) for each row of ``documents``.

    ``documents`` needs doc_id and text, ``target`` text; other columns are ignored.  Of the
    documents with at least LEAST_WORDS words, the DRAWN_PERCENT percent (rounded down) with the
    highest scores have a rank, from 1; all others have none.  Ties go to the smaller doc_id;
    rows that share a doc_id and a score are ranked in any order.  A null text has no words.
    Rows with a null doc_id share one random number and come last among equals.  With an empty
    target all buckets are equally rare there, so documents of rare features weigh most.
    """
    name = F.concat(F.lit(f"{SEED}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    share = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = (
        target_weights(documents, target)
        .withColumn("score", F.col("weight") + F.floor(-SCALE * F.log(-F.log(share))))
        .withColumn("can", F.col("n_words") >= LEAST_WORDS)
        .checkpoint()
    )
    order = [F.desc("can"), F.desc("score"), F.asc_nulls_last("doc_id")]
    placed = scored.repartitionByRange(*order).withColumn("part", F.spark_partition_id()).checkpoint()
    sizes = placed.groupBy("part").agg(F.count_if("can").alias("n")).orderBy("part").collect()
    drawn = DRAWN_PERCENT * sum(row["n"] for row in sizes) // 100
    before, done = [], 0
    for row in sizes:
        if done < drawn:
            before.append((row["part"], done))
        done += row["n"]
    before = documents.sparkSession.createDataFrame(before, "part int, before long")
    placed = placed.join(F.broadcast(before), "part", "left")
    place = F.col("before") + F.row_number().over(Window.partitionBy("part").orderBy(*order))
    columns = ["doc_id", "n_features", "weight", "score"]
    first = placed.where("before is not null").withColumn("place", place)
    return first.select(*columns, F.when(F.col("place") <= drawn, F.col("place")).alias("rank")).unionByName(
        placed.where("before is null").select(*columns, F.lit(None).cast("long").alias("rank"))
    )
