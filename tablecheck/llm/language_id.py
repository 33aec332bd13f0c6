"""Names the language of a text with a string kernel.

The kernel of two texts is the number of distinct character n-grams of one to three
characters that both have, divided by the root of the product of their own numbers.  A few
labelled texts, the landmarks, span the space in which all others are described (the Nyström
method): a text becomes its kernel values with the landmarks.  One ridge regression for each
language separates it from the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecheck.llm.words import pieces

#: N-grams are told apart by so many bits of their hash.
GRAM_BITS = 14
#: Landmarks taken of each language, and of all together unless there are more languages.
LANDMARKS, ALL_LANDMARKS = 24, 2_400
#: Labelled texts of each language that the regression is fitted to.
FITTED_TEXTS = 400
RIDGE = 1e-3
#: What a text without a letter gets.
UNKNOWN = "und"

_ROWS = 256


def presence(text: str) -> np.ndarray:
    """Which of the 2**GRAM_BITS n-gram hashes the whole text has, ignoring case."""
    found = np.zeros(1 << GRAM_BITS, dtype=bool)
    codes = np.frombuffer((" " + text.lower() + " ").encode("utf-32-le"), dtype=np.uint32)
    grams = codes
    for size in (1, 2, 3):
        if size > 1:
            grams = grams[:-1] * np.uint32(0x01000193) + codes[size - 1 :]
        found[(grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - GRAM_BITS)] = True
    return found


@dataclass
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray  # n-gram presence over its root, a column for each landmark
    weights: np.ndarray  # a row for each landmark and a last one, a column for each language

    def scores(self, texts: list[str]) -> np.ndarray:
        """A row for each text: the regressions' answers, made into shares of one."""
        grams = np.array([presence(t) for t in texts], dtype=np.float32)
        answers = _with_one(_kernel(grams, self.landmarks)) @ self.weights
        answers = np.exp(8 * (answers - answers.max(axis=1, keepdims=True)))
        return answers / answers.sum(axis=1, keepdims=True)


def _kernel(grams: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    return grams @ landmarks / np.sqrt(grams.sum(axis=1, keepdims=True))


def _with_one(values: np.ndarray) -> np.ndarray:
    return np.hstack([values, np.ones((len(values), 1), dtype=values.dtype)])


def fit(labelled: DataFrame) -> LanguageModel:
    """Learn from columns text and lang.

    Rows without a language or without a letter are left out.  The model is fitted to
    FITTED_TEXTS texts of every language, chosen by a hash of the text, and the first
    LANDMARKS of them, or fewer if there are many languages, are its landmarks.
    """
    usable = labelled.where("lang is not null and text rlike '\\\\p{L}'").select("lang", "text")
    sizes = usable.groupBy("lang").agg(F.count("*").alias("texts"))
    # Takes about twice the texts wanted by their hash, then the first ones: no large sort.
    rank = F.pmod(F.xxhash64("text"), F.lit(1 << 40))
    drawn = usable.join(F.broadcast(sizes), "lang").where(rank < F.lit(2.0 * FITTED_TEXTS * (1 << 40)) / F.col("texts"))
    packed = drawn.select("lang", rank.alias("rank"), "text").mapInArrow(_packed, "lang string, rank long, grams binary")
    rows = packed.groupBy("lang").agg(
        F.slice(F.array_sort(F.collect_set(F.struct("rank", "grams"))), 1, FITTED_TEXTS).alias("texts")
    )
    found = {r["lang"]: np.array([np.frombuffer(t["grams"], np.uint8) for t in r["texts"]]) for r in rows.collect()}
    if not found:
        return LanguageModel([], np.zeros((1 << GRAM_BITS, 0)), np.zeros((1, 0)))
    languages = sorted(found)
    each = max(1, min(LANDMARKS, ALL_LANDMARKS // len(languages)))
    marks = np.unpackbits(np.vstack([found[x][:each] for x in languages]), axis=1).astype(np.float32)
    landmarks = (marks / np.sqrt(marks.sum(axis=1, keepdims=True))).T
    # The landmarks' own kernel turns their values into coordinates; it is folded into the weights.
    own = _kernel(marks, landmarks).astype(np.float64)
    values, vectors = np.linalg.eigh((own + own.T) / 2)
    kept = values > 1e-6 * values.max()
    turn = vectors[:, kept] / np.sqrt(values[kept])
    near = [_kernel(np.unpackbits(found[x], axis=1).astype(np.float32), landmarks) for x in languages]
    points = _with_one(np.vstack(near).astype(np.float64) @ turn)
    target = np.repeat(np.eye(len(languages)), [len(found[x]) for x in languages], axis=0)
    ridge = RIDGE * len(points) * np.eye(points.shape[1])
    weights = np.linalg.solve(points.T @ points + ridge, points.T @ target)
    weights = np.vstack([turn @ weights[:-1], weights[-1:]]).astype(np.float32)
    return LanguageModel(languages, np.ascontiguousarray(landmarks), weights)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts' n-grams at one bit each, so that no long text leaves its task."""
    for batch in batches:
        for piece in pieces(batch):
            grams = [np.packbits(presence(t)).tobytes() for t in piece.column("text").to_pylist()]
            yield pa.record_batch({"lang": piece.column("lang"), "rank": piece.column("rank"), "grams": grams})


def predict(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Columns doc_id, ``lang_pred`` and ``score`` (0 to 1) for each row, from its text alone.

    A null text, or one without a letter, gets ``und`` and 0, as does every text if no
    language was learned.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for piece in pieces(batch):
                texts = piece.column("text").to_pylist()
                names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
                worded = [i for i, t in enumerate(texts) if t and known.languages and any(map(str.isalpha, t))]
                for start in range(0, len(worded), _ROWS):
                    some = worded[start : start + _ROWS]
                    shares = known.scores([texts[i] for i in some])
                    for i, row in zip(some, shares):
                        best = int(row.argmax())
                        names[i], scores[i] = known.languages[best], float(row[best])
                yield pa.record_batch(
                    {"doc_id": piece.column("doc_id"), "lang_pred": names, "score": pa.array(scores, pa.float64())}
                )

    table = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return table.mapInArrow(rows, "doc_id long, lang_pred string, score double")


def held_out(folds: int, fold: int):
    """Whether a document belongs to the part that nothing is learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_languages(documents: DataFrame, folds: int = 5, fold: int = 0) -> DataFrame:
    """Predict every document's language, having learned from all folds but one."""
    model = fit(documents.where(~held_out(folds, fold)))
    return predict(documents, model).select("doc_id", held_out(folds, fold).alias("held_out"), "lang_pred", "score")
