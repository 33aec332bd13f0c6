"""Learns to tell good texts from bad ones without labels.

Several rough judges vote on every text: good, bad or no opinion.  Expectation-maximisation
over the counts of all vote patterns estimates how far each judge can be trusted, and so how
likely a text with given votes is good.  A linear scorer on hashed letter pairs then learns
these likelihoods and judges all texts by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecheck.llm.words import Splitter, Words, pieces

#: Judge: (good up to, bad from) a value, or the other way round if the first is larger.
JUDGES: dict[str, tuple[float, float]] = {
    "symbols_per_word": (0.05, 0.2),
    "odd_word_share": (0.05, 0.2),
    "same_word_as_before": (0.05, 0.2),
    "capital_share": (0.1, 0.3),
    "marks_per_word": (0.35, 0.8),
    "bytes_per_word": (9.0, 13.0),
    "different_word_share": (0.35, 0.15),
}
#: In texts with fewer words than LEAST_WORDS only these judges vote; the others need more.
LEAST_WORDS = 20
SHORT_TEXT_JUDGES = ("symbols_per_word", "odd_word_share", "same_word_as_before")
#: Different words are counted in each run of so many, as their share falls with length.
WINDOW_WORDS = 2_000
FEATURES = 1 << 11
#: Texts that the linear scorer is fitted to, about.
FITTED_TEXTS = 6_000
STEPS, LEARNING_RATE, SHRINK = 300, 0.5, 1e-4
EM_ROUNDS = 100
#: How often judges have no opinion, vote good and vote bad on good texts, and on bad ones, as
#: assumed beforehand.  The assumption weighs half as much as all texts.
ON_GOOD, ON_BAD = (0.05, 0.9495, 0.0005), (0.05, 0.88, 0.07)
#: Texts that score less are rejected.
LEAST_SCORE = 0.5


def _per_text(words: Words, of_words: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([0.0], np.cumsum(of_words, dtype=np.float64)))
    return np.diff(sums[words.bounds])


def _per_byte(words: Words, of_bytes: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([0], np.cumsum(of_bytes, dtype=np.int64)))
    return np.diff(sums[np.append(words.begins, len(words.data))])


def _table(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters.encode())] = True
    return table


_SYMBOLS, _MARKS = _table("#*$%&<>^~=|\\"), _table("!?.,;:")
_CAPITALS, _SMALL = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _table("abcdefghijklmnopqrstuvwxyz")


def votes(words: Words) -> np.ndarray:
    """A row for each text, a column for each judge: 1 good, 2 bad, 0 no opinion, 3 not asked."""
    hashes, data = words.hashes, words.data
    n = np.maximum(np.diff(words.bounds), 1)
    again = np.zeros(len(hashes), dtype=bool)
    again[1:] = hashes[1:] == hashes[:-1]
    different = [
        sum(len(np.unique(hashes[k : min(b, k + WINDOW_WORDS)])) for k in range(a, b, WINDOW_WORDS))
        for a, b in zip(words.bounds, words.bounds[1:])
    ]
    odd = np.concatenate(([0], np.cumsum(_SYMBOLS[data])))
    capitals, small = _per_byte(words, _CAPITALS[data]), _per_byte(words, _SMALL[data])
    values = {
        "symbols_per_word": _per_byte(words, _SYMBOLS[data]) / n,
        "odd_word_share": _per_text(words, odd[words.ends] > odd[words.starts]) / n,
        "same_word_as_before": _per_text(words, again) / n,
        "capital_share": capitals / np.maximum(capitals + small, 1),
        "marks_per_word": _per_byte(words, _MARKS[data]) / n,
        "bytes_per_word": _per_text(words, words.ends - words.starts) / n,
        "different_word_share": np.array(different) / n,
    }
    columns = []
    for name, (good, bad) in JUDGES.items():
        sign = 1 if good < bad else -1
        value = values[name] * sign
        columns.append(np.where(value <= good * sign, 1, np.where(value >= bad * sign, 2, 0)))
    out = np.stack(columns, axis=1)
    sizes = np.diff(words.bounds)
    out[np.ix_(sizes < LEAST_WORDS, [name not in SHORT_TEXT_JUDGES for name in JUDGES])] = 3
    out[sizes == 0] = 0
    return out


def letter_pairs(words: Words) -> np.ndarray:
    """A row for each text: how often each hashed pair of bytes occurs, as a unit vector."""
    data = words.data.astype(np.uint32)
    pairs = (data[:-1] * 251 + data[1:]) * np.uint32(0x9E3779B1) >> np.uint32(21) if len(data) > 1 else data[:0]
    edges = np.append(words.begins, len(data))
    rows = np.array([np.bincount(pairs[a : max(a, b - 1)], minlength=FEATURES) for a, b in zip(edges, edges[1:])])
    rows = np.sqrt(rows, dtype=np.float32)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-6)


def trust(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How likely a text with each vote pattern is good.

    Judges are taken to err independently.  Each looks for one kind of fault, and a bad text
    may have just one, so what a vote says of a text starts out from ON_GOOD and ON_BAD.
    A text without votes tells nothing of the judges, and counts as good.
    """
    silent = ~patterns.any(axis=1)
    counts = np.where(silent, 0, counts)
    seen, total = np.eye(4)[patterns][..., :3], counts.sum()  # pattern, judge, vote
    good = np.where((patterns == 2).any(axis=1), 0.05, 0.95)
    for _ in range(EM_ROUNDS):
        odds = np.zeros(len(patterns))
        for weight, assumed, sign in ((good * counts, ON_GOOD, 1), ((1 - good) * counts, ON_BAD, -1)):
            votes_cast = np.einsum("p,pjv->jv", weight, seen)
            share = (votes_cast + np.array(assumed) * total / 2) / (votes_cast.sum(axis=1, keepdims=True) + total / 2)
            odds += sign * (np.log((weight.sum() + 1) / (total + 2)) + np.einsum("pjv,jv->p", seen, np.log(share)))
        good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return np.where(silent, 1.0, good)


def fit(documents: DataFrame) -> np.ndarray:
    """Weights of the linear scorer, the last of them constant, learned from column text.

    All texts vote; the scorer is fitted to about FITTED_TEXTS of them, half with a vote for
    bad if there are enough.
    """
    texts = documents.select("text")

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = Splitter(lower=False)
        for batch in batches:
            for words in splitter.split(batch.column("text")):
                patterns, counts = np.unique(votes(words) @ 4 ** np.arange(len(JUDGES)), return_counts=True)
                yield pa.record_batch({"pattern": patterns, "n": counts})

    rows = texts.mapInArrow(vote, "pattern long, n long").groupBy("pattern").agg(F.sum("n")).collect()
    if not rows:
        return np.zeros(FEATURES + 1)
    codes, counts = np.array(sorted((r[0], r[1]) for r in rows)).T
    patterns = codes[:, None] // 4 ** np.arange(len(JUDGES)) % 4
    good, doubted = trust(patterns, counts), (patterns == 2).any(axis=1)
    wanted = np.where(doubted, FITTED_TEXTS / 2 / max(1, counts[doubted].sum()), FITTED_TEXTS / 2 / max(1, counts[~doubted].sum()))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = Splitter(lower=False)
        for batch in batches:
            for words in splitter.split(batch.column("text")):
                at = np.searchsorted(codes, votes(words) @ 4 ** np.arange(len(JUDGES)))
                place = (batch.column("row").slice(words.first, len(words)).to_numpy() % 1_000_003) / 1_000_003
                drawn = np.flatnonzero(place < wanted[at])
                if len(drawn):
                    pairs = letter_pairs(words)[drawn].astype(np.float16)
                    yield pa.record_batch({"good": good[at[drawn]], "pairs": pa.array([x.tobytes() for x in pairs], pa.binary())})

    row = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40)).alias("row")
    drawn = documents.select("text", row).mapInArrow(sample, "good double, pairs binary").toArrow()
    if not len(drawn):
        return np.append(np.zeros(FEATURES), 1.0)
    pairs = np.frombuffer(b"".join(drawn.column("pairs").to_pylist()), np.float16).reshape(-1, FEATURES).astype(np.float32)
    points, target = np.hstack([pairs, np.ones((len(pairs), 1), np.float32)]), drawn.column("good").to_numpy()
    weights, slopes = np.zeros(FEATURES + 1, np.float32), np.full(FEATURES + 1, 1e-8)
    for _ in range(STEPS):
        gradient = points.T @ (target - _chance(points @ weights)) / len(points) - SHRINK * weights
        slopes += gradient**2
        weights += (LEARNING_RATE * gradient / np.sqrt(slopes)).astype(np.float32)
    return weights


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def score_quality(documents: DataFrame) -> DataFrame:
    """All columns of ``documents`` with ``quality_score`` (0 to 1) and ``good``.

    Learns from the same texts.  A text that is null or has no word scores 1:
    nothing speaks against it.  Columns of these two names are replaced.
    """
    documents = documents.drop("quality_score", "good")
    shared = documents.sparkSession.sparkContext.broadcast(fit(documents))
    names = documents.columns

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, splitter = shared.value, Splitter(lower=False)
        for batch in batches:
            for piece in pieces(batch):
                for words in splitter.split(piece.column("text")):
                    scores = _chance(letter_pairs(words) @ weights[:-1] + weights[-1]).astype(np.float64)
                    scores[np.diff(words.bounds) == 0] = 1.0
                    part = piece.slice(words.first, len(words))
                    yield pa.record_batch([*part.columns, pa.array(scores)], names=[*names, "quality_score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    scored = documents.mapInArrow(rows, f"{fields}, quality_score double")
    return scored.withColumn("good", F.col("quality_score") >= LEAST_SCORE)
