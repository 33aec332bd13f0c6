"""Tags toxic words with a linear-chain conditional random field.

Labels say only whether a whole document is toxic.  Words that occur in many different
places of toxic documents, and hardly in others, label the tokens.  The field learns two
tags from them: it weighs each word and its first letters, and how tags follow one another
within a line.  Forward and backward sums give every word's probability of being toxic; a
document is as toxic as its most toxic word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecheck.llm.counting import most_frequent
from tablecheck.llm.language_id import held_out
from tablecheck.llm.words import PUNCTUATION, Splitter, Words, mix, pieces

FEATURE_BITS = 18
#: A word's features besides the whole word: its first bytes, so many of them.
PREFIXES = (4, 5, 6)
#: Words of a line that are tagged together; longer lines are cut.
CHAIN_WORDS = 128
#: Least evidence (log-likelihood ratio) and different places of a word that labels tokens.
LEAST_EVIDENCE, LEAST_PLACES = 20.0, 4
#: Such words that are used at most.
MAX_WORDS = 100_000
#: Labelled documents that are learned from.  Of more, a random part of about this size is taken,
#: so the labels can be sent to all tasks, and texts are read where they are.
LABELLED_DOCUMENTS = 40_000
#: Labelled documents of each kind, and lines of them, that the field is fitted to.
FITTED_DOCUMENTS, FITTED_LINES = 2_000, 16_000
STEPS, LEARNING_RATE, SHRINK = 40, 0.5, 1e-7
#: Documents that score this much or more count as toxic.
TOXIC_SCORE = 0.7


@dataclass
class Chains:
    """Lines of words; ``starts`` and ``sizes`` place each in the feature rows, longest first."""

    features: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray


@dataclass
class Field:
    weights: np.ndarray  # how much a feature speaks for the toxic tag
    moves: np.ndarray  # log weights of tag pairs
    bias: float

    def tag(self, chains: Chains) -> np.ndarray:
        """Each word's probability of being toxic."""
        return self.sums(chains, False)[0]

    def sums(self, chains: Chains, count_pairs: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Marginals of each word, and the expected number of each pair of tags."""
        n = len(chains.features)
        own = np.clip(self.weights[chains.features].sum(axis=1) + self.bias, -30, 30)
        emit = np.stack([np.ones(n), np.exp(own)], axis=1)
        emit /= emit.sum(axis=1, keepdims=True)
        move, longest = np.exp(self.moves), int(chains.sizes.max(initial=0))
        forward, backward, pairs = emit.copy(), np.ones((n, 2)), np.zeros((2, 2))
        # At each step only the lines that are long enough take part: they come first.
        active = [int(np.searchsorted(-chains.sizes, -t)) for t in range(longest + 1)]
        for t in range(1, longest):
            at = chains.starts[: active[t]] + t
            step = (forward[at - 1] @ move) * emit[at]
            forward[at] = step / step.sum(axis=1, keepdims=True)
        for t in range(longest - 1, 0, -1):
            at = chains.starts[: active[t]] + t
            ahead = emit[at] * backward[at]
            if count_pairs:
                both = forward[at - 1][:, :, None] * move * ahead[:, None, :]
                pairs += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            step = ahead @ move.T
            backward[at - 1] = step / step.sum(axis=1, keepdims=True)
        joint = forward * backward
        return joint[:, 1] / joint.sum(axis=1), pairs


def chains_of(words: Words) -> Chains:
    """Features and lines of the words of consecutive documents."""
    starts, ends, data = words.starts, words.ends, words.data
    keys = [words.hashes]
    for size in PREFIXES:
        key = np.full(len(starts), size, dtype=np.uint64)
        for k in range(size):
            letter = data[np.minimum(starts + k, ends - 1)] if len(data) else data
            key = key * np.uint64(257) + np.where(starts + k < ends, letter, 0).astype(np.uint64)
        keys.append(mix(key))
    features = (np.stack(keys, axis=1) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)
    breaks = np.flatnonzero(data == 0x0A)
    line = np.searchsorted(breaks, starts)
    first = np.zeros(len(starts) + 1, dtype=bool)
    first[words.bounds] = True
    first = first[:-1]
    first[1:] |= line[1:] != line[:-1]
    opens = np.flatnonzero(first)
    within = np.arange(len(starts)) - np.repeat(opens, np.diff(np.append(opens, len(starts))))
    opens = np.flatnonzero(within % CHAIN_WORDS == 0)
    sizes = np.diff(np.append(opens, len(starts)))
    order = np.argsort(-sizes, kind="stable")
    return Chains(features, opens[order], sizes[order])


def toxic_words(labelled: DataFrame) -> np.ndarray:
    """Hashes of words that mark toxic documents, from columns text and toxic (0 or 1).

    A word counts once for each different word before it, so that copies of one document
    add nothing.
    """

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = Splitter(PUNCTUATION)
        for batch in batches:
            for words in splitter.split(batch.column("text")):
                before = np.concatenate(([np.uint64(0)], words.hashes[:-1]))[: len(words.hashes)]
                toxic = np.repeat(batch.column("toxic").slice(words.first, len(words)).to_numpy(), np.diff(words.bounds))
                yield pa.record_batch(
                    {"word": words.hashes.view(np.int64), "before": before.view(np.int64), "toxic": toxic.astype(np.int64)}
                )

    seen = labelled.select("text", F.col("toxic").cast("long").alias("toxic")).mapInArrow(
        places, "word long, before long, toxic long"
    )
    counts = seen.distinct().groupBy("word").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")).checkpoint()
    total = counts.agg(F.sum("t"), F.sum("c")).first()
    if not total[0] or not total[1]:
        return np.zeros(0, dtype=np.uint64)
    share = total[0] / (total[0] + total[1])
    t, c = F.col("t"), F.col("c")
    n = t + c
    evidence = 2 * (t * F.log(t / (n * share)) + F.when(c > 0, c * F.log(c / (n * (1 - share)))).otherwise(0))
    found = counts.where((t >= LEAST_PLACES) & (t > 2 * n * share) & (c * 20 <= t)).withColumn("evidence", evidence)
    top = most_frequent(found.where(F.col("evidence") >= LEAST_EVIDENCE), "evidence", MAX_WORDS).select("word").toArrow()
    return np.sort(top.column("word").to_numpy().view(np.uint64))


def fit(labelled: DataFrame) -> Field:
    """Learn from columns doc_id, text and toxic, of a sample of FITTED_DOCUMENTS of each kind."""
    labelled = labelled.where("text is not null and toxic in (0, 1)").select("doc_id", "text", "toxic")
    marked = toxic_words(labelled)
    sizes = dict(labelled.groupBy("toxic").count().collect())
    share = F.when(F.col("toxic") == 1, FITTED_DOCUMENTS / max(1, sizes.get(1, 0))).otherwise(
        FITTED_DOCUMENTS / max(1, sizes.get(0, 0))
    )
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    kept = FITTED_LINES / 2 / FITTED_DOCUMENTS

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """About ``kept`` lines of each document: those with marked words before others."""
        splitter = Splitter(PUNCTUATION)
        for batch in batches:
            for words in splitter.split(batch.column("text")):
                chains = chains_of(words)
                tags = np.isin(words.hashes, marked)
                before = np.concatenate(([0], np.cumsum(tags)))
                plain = before[chains.starts + chains.sizes] == before[chains.starts]
                rank = mix(words.hashes[chains.starts]) >> np.uint64(1) | plain.astype(np.uint64) << np.uint64(63)
                drawn = np.argsort(rank)[: int(kept * len(words)) + 1]
                places = [slice(a, a + n) for a, n in zip(chains.starts[drawn], chains.sizes[drawn])]
                yield pa.record_batch(
                    {
                        "features": pa.array([chains.features[at].tobytes() for at in places], pa.binary()),
                        "tags": pa.array([tags[at].tobytes() for at in places], pa.binary()),
                    }
                )

    rows = sample.select("text").mapInArrow(lines, "features binary, tags binary").collect()
    width = 1 + len(PREFIXES)
    # More lines than expected are cut at random, whatever their length.
    rows = sorted(rows, key=lambda r: (crc32(r["features"]), r["features"]))[: 2 * FITTED_LINES]
    rows.sort(key=lambda r: (-len(r["tags"]), r["features"]))
    lengths = np.array([len(r["tags"]) for r in rows], dtype=np.int64)
    features = np.frombuffer(b"".join(r["features"] for r in rows), dtype=np.int32).reshape(-1, width)
    tags = np.frombuffer(b"".join(r["tags"] for r in rows), dtype=bool)
    return _fitted(Chains(features, np.cumsum(lengths) - lengths, lengths), tags)


def _fitted(chains: Chains, tags: np.ndarray) -> Field:
    """Climb the likelihood of the tags, each weight by steps fitted to its own slopes."""
    field = Field(np.zeros(1 << FEATURE_BITS), np.zeros((2, 2)), -4.0)
    if not len(tags):
        return field
    inner = np.ones(len(tags), dtype=bool)
    inner[chains.starts] = False
    at = np.flatnonzero(inner)
    true_pairs = np.bincount(2 * tags[at - 1] + tags[at], minlength=4).reshape(2, 2)
    slopes, move_slopes = np.full(len(field.weights), 1e-8), np.full((2, 2), 1e-8)
    for _ in range(STEPS):
        marginals, pairs = field.sums(chains)
        off = tags - marginals
        gradient = np.bincount(chains.features.ravel(), np.repeat(off, chains.features.shape[1]), len(field.weights))
        gradient -= SHRINK * len(tags) * field.weights
        slopes += gradient**2
        field.weights += LEARNING_RATE * gradient / np.sqrt(slopes)
        change = (true_pairs - pairs) / len(tags)
        move_slopes += change**2
        field.moves += 0.1 * change / np.sqrt(move_slopes)
    return field


def tag_documents(documents: DataFrame, field: Field) -> DataFrame:
    """Columns doc_id, ``score`` and ``spans`` for each row, from its text alone.

    ``score`` (0 to 1) is the probability of the most toxic word.  ``spans`` are the (start,
    end) character offsets of all words that are more likely toxic than not.  A text that is
    null or has no word scores 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(field)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field, splitter = shared.value, Splitter(PUNCTUATION)
        for batch in batches:
            for piece in pieces(batch):
                for words in splitter.split(piece.column("text")):
                    marginals = field.tag(chains_of(words)) if len(words.hashes) else np.zeros(0)
                    scores, spans = np.zeros(len(words)), [[] for _ in range(len(words))]
                    some = np.diff(words.bounds) > 0
                    if some.any():
                        scores[some] = np.maximum.reduceat(marginals, words.bounds[:-1][some])
                    toxic = np.flatnonzero(marginals > 0.5)
                    if len(toxic):
                        chars = np.concatenate(([0], np.cumsum((words.data & 0xC0) != 0x80)))
                        owner = np.searchsorted(words.bounds, toxic, side="right") - 1
                        base = words.begins[owner]
                        for doc, a, b in zip(
                            owner.tolist(),
                            (chars[words.starts[toxic]] - chars[base]).tolist(),
                            (chars[words.ends[toxic]] - chars[base]).tolist(),
                        ):
                            spans[doc].append({"start": a, "end": b})
                    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
                    yield pa.record_batch(
                        {
                            "doc_id": piece.column("doc_id").slice(words.first, len(words)),
                            "score": np.minimum(scores, 1.0),
                            "spans": pa.array(spans, kind),
                        }
                    )

    table = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return table.mapInArrow(rows, "doc_id long, score double, spans array<struct<start:long,end:long>>")


def score_toxicity(documents: DataFrame, labels: DataFrame, folds: int = 3, fold: int = 1) -> DataFrame:
    """Score every document, having learned from the labels of all folds but one.

    ``labels`` has doc_id and toxic (0 or 1; other rows are ignored).  Of several labels of one
    document the highest counts.  Without any label all scores are low.  Long texts are scored
    whole, and repeated rows stay repeated.
    """
    known = labels.where(~held_out(folds, fold) & F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).checkpoint()
    share = LABELLED_DOCUMENTS / max(1, known.count())
    known = known.where(F.pmod(F.xxhash64("doc_id", F.lit("label")), F.lit(1_000_003)) < share * 1_000_003)
    field = fit(documents.select("doc_id", "text").join(F.broadcast(known), "doc_id"))
    return tag_documents(documents, field).select(
        "doc_id",
        held_out(folds, fold).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        "spans",
    )
