"""Groups words with their rarer misspellings: words that differ by one letter.

Each word picks two bigrams that don't overlap, its pivots, from its rarest ones.  One edit can
spoil only one of them, so any word one edit away still has the other among its own rarest
bigrams, in the same place as seen from the side that the edit didn't touch:

1. count the words of all texts, and in how many words each bigram occurs,
2. index each word by its rarest bigrams, each with all that comes before it or after it,
3. look up each word's pivots in that index,
4. verify that what remains of both words is one edit apart.

A block of the index holds words with the same beginning, or the same end, around a rare
bigram.  Within a block, words one edit apart have a common remainder once the right letter is
left out, so they are found by hashes of such remainders and not by comparing all pairs.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecheck.llm.blocks import whole_blocks
from tablecheck.llm.words import mix

LEAST_LETTERS = 7
LEAST_COUNT = 2
#: A near word is the usual form if it occurs so many times as often.
FORM_RATIO = 10
#: In one of so many pairs of document and word, a letter of the word is left out.
TYPO_ONE_IN = 31
#: Bigrams that hold the pivots.  Any three hold two that don't overlap.
PREFIX_GRAMS = 3
#: One edit makes up to two new bigrams, which may come before those that two words share.
INDEXED_GRAMS = PREFIX_GRAMS + 2
#: Different words that a task counts at a time.
COUNT_WORDS = 500_000
#: Rows of the index that a task compares at a time.
BLOCK_ROWS = 200_000

#: Words are kept in Latin-1, one byte for each letter.
_WORD = re.compile("[A-Za-zÀ-ÿ]{%d,}" % LEAST_LETTERS)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def spelling_variants(documents: DataFrame) -> DataFrame:
    """One row (word, form, root, n, n_near, form_n) for each word of all texts.

    ``documents`` needs doc_id and text; other columns are ignored.  Words are runs of letters
    with A-Z lower-cased, of at least LEAST_LETTERS letters, that occur LEAST_COUNT times or
    more (``n``).  In some documents a letter is left out of a word, chosen by a checksum of
    doc_id and word, which plants misspellings of known words.  ``n_near`` is the number of
    words one edit away.  ``form`` is the most frequent of them (ties: the first by code points)
    if it occurs FORM_RATIO times as often as the word, else null; ``root`` is where forms lead
    to in the end, or the word itself.  A null text has no words; a null doc_id counts as an
    empty one; repeated rows count as often as they occur.
    """
    words = count_words(documents).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("near"))).alias("best")
    near = (
        near_words(words)
        .groupBy("word", "near")
        .agg(F.first("near_n").alias("near_n"))
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), best)
    )
    is_form = -F.col("best.n") >= FORM_RATIO * F.col("n")
    found = (
        words.join(near, "word", "left")
        .select(
            "word",
            F.when(is_form, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(is_form, -F.col("best.n")).alias("form_n"),
        )
        .checkpoint()
    )
    found = found.join(last_forms(found.where("form is not null").select("word", "form")), "word", "left")
    text = lambda c: F.decode(c, "ISO-8859-1")
    return found.select(
        text(F.col("word")).alias("word"),
        text(F.col("form")).alias("form"),
        text(F.coalesce("root", "word")).alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def count_words(documents: DataFrame) -> DataFrame:
    """(word, n) of all words that are long and frequent enough."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary())):
                found = Counter(_WORD.findall((text.as_py() or b"").lower().decode("utf-8", "replace")))
                for word, n in found.items():
                    counts[as_written(doc, word)] += n
                if len(counts) >= COUNT_WORDS:
                    yield _count_rows(counts)
                    counts.clear()
        yield _count_rows(counts)

    name = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc_id")
    counted = documents.select(name, "text").mapInArrow(rows, "word binary, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def as_written(doc: str, word: str) -> str:
    """The word as the document has it, with a letter left out of some."""
    h = zlib.crc32(f"{doc}:{word}".encode())
    if h % TYPO_ONE_IN:
        return word
    return word[: h % len(word)] + word[h % len(word) + 1 :]


def _count_rows(counts: Counter[str]) -> pa.RecordBatch:
    kept = {w: n for w, n in counts.items() if len(w) >= LEAST_LETTERS}
    words = pa.array([w.encode("latin-1") for w in kept], pa.binary())
    return pa.record_batch({"word": words, "n": pa.array(kept.values(), pa.int64())})


def gram_counts(words: DataFrame) -> np.ndarray:
    """How often each bigram, as a 16-bit number, occurs in the different words."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, dtype=np.int64)
        for batch in batches:
            for word in batch.column("word").to_pylist():
                np.add.at(total, _grams(word), 1)
        gram = np.flatnonzero(total)
        yield pa.record_batch({"gram": gram, "n": total[gram]})

    out = np.zeros(1 << 16, dtype=np.int64)
    for row in words.select("word").mapInArrow(rows, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect():
        out[row["gram"]] = row["n"]
    return out


def _grams(word: bytes) -> np.ndarray:
    letters = np.frombuffer(word, dtype=np.uint8).astype(np.int64)
    return letters[:-1] << 8 | letters[1:]


def pivots(costs: dict[int, int]) -> tuple[int, int]:
    """The two positions, of bigrams that don't overlap, with the least sum of costs.

    Goes through the positions once and keeps, for each, the cheapest bigram that ends before it.
    """
    positions, ended = sorted(costs), 0
    cheapest, best = None, None
    for p in positions:
        while positions[ended] + 2 <= p:
            q = positions[ended]
            cheapest = q if cheapest is None or costs[q] < costs[cheapest] else cheapest
            ended += 1
        if cheapest is not None and (best is None or costs[cheapest] + costs[p] < costs[best[0]] + costs[best[1]]):
            best = cheapest, p
    return best


def index_rows(word: bytes, counts: np.ndarray) -> list[tuple[int, int, int, bool]]:
    """(block, start, end, asks) for each place of the word in the index.

    A block stands for what the word has up to the end of a rare bigram, or from its start on;
    ``word[start:end]`` remains.  The word asks for others where the bigram is a pivot: its
    first pivot for words that differ later, the second for words that differ earlier.
    """
    grams = _grams(word)
    n = counts[grams]
    order = np.lexsort((grams, n))
    # All bigrams as rare as the last that may hold a pivot, but no more than needed.
    last = order[PREFIX_GRAMS - 1]
    rare = order[:INDEXED_GRAMS]
    rare = rare[(n[rare] < n[last]) | ((n[rare] == n[last]) & (grams[rare] <= grams[last]))].tolist()
    left, right = pivots({p: int(n[p]) for p in rare[:PREFIX_GRAMS]})
    rows = []
    for p in rare:
        rows.append((xxhash.xxh64_intdigest(word[: p + 2], 1), p + 2, len(word), p == left))
        rows.append((xxhash.xxh64_intdigest(word[p:], 2), 0, p, p == right))
    return rows


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for every two words one edit apart, both ways; pairs may repeat."""
    counts = gram_counts(words)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [index_rows(w, counts) for w in batch.column("word").to_pylist()]
            place = np.repeat(np.arange(len(found)), [len(x) for x in found])
            block, start, end, asks = zip(*(row for x in found for row in x)) if found else ((),) * 4
            yield pa.record_batch(
                {
                    "block": np.array(block, dtype=np.uint64).view(np.int64),
                    "word": batch.column("word").take(pa.array(place)),
                    "n": batch.column("n").take(pa.array(place)),
                    "start": pa.array(start, pa.int32()),
                    "end": pa.array(end, pa.int32()),
                    "asks": pa.array(asks, pa.bool_()),
                }
            )

    n = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = (
        words.mapInArrow(index, "block long, word binary, n long, start int, end int, asks boolean")
        .repartition(n, "block")
        .sortWithinPartitions("block")
        .mapInArrow(_near_in_blocks, "word binary, n long, near binary, near_n long, remainder long, asks boolean")
        .checkpoint()
    )
    pairs = found.where("near is not null").select("word", "n", "near", "near_n")
    large = found.where("near is null")
    if not large.isEmpty():
        others = large.select("remainder", F.col("word").alias("near"), F.col("n").alias("near_n")).where("not asks")
        met = large.where("asks").select("word", "n", "remainder").join(others, "remainder")
        letters = [F.decode(c, "ISO-8859-1") for c in ("word", "near")]
        pairs = pairs.unionByName(met.where(F.levenshtein(*letters) == 1).select("word", "n", "near", "near_n"))
    back = pairs.select(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select("word", "near", "near_n").unionByName(back)


def _near_in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of words one edit apart; of blocks too large for a task, all remainders instead."""
    for table, large in whole_blocks(batches, "block", BLOCK_ROWS):
        table = table if large else _shared_blocks(table)
        if not table.num_rows:
            continue
        asking, others = remainders(table)
        words, n = table.column("word").combine_chunks(), table.column("n").combine_chunks()
        if large:
            for (keys, rows), asks in ((asking, True), (others, False)):
                own = pa.array(rows)
                none = pa.nulls(len(rows))
                yield pa.record_batch(
                    {
                        "word": words.take(own),
                        "n": n.take(own),
                        "near": none.cast(pa.binary()),
                        "near_n": none.cast(pa.int64()),
                        "remainder": keys.view(np.int64),
                        "asks": pa.array(np.full(len(rows), asks)),
                    }
                )
            continue
        own, near = _matches(*asking, *others)
        pairs = [words.take(pa.array(x)).to_pylist() for x in (own, near)]
        good = np.array([one_edit_apart(a, b) for a, b in zip(*pairs)], dtype=bool)
        own, near = pa.array(own[good]), pa.array(near[good])
        yield pa.record_batch(
            {
                "word": words.take(own),
                "n": n.take(own),
                "near": words.take(near),
                "near_n": n.take(near),
                "remainder": pa.nulls(len(own), pa.int64()),
                "asks": pa.nulls(len(own), pa.bool_()),
            }
        )


def _shared_blocks(table: pa.Table) -> pa.Table:
    """The rows of blocks that hold different words."""
    word = table.column("word").combine_chunks().dictionary_encode().indices.to_numpy()
    block = table.column("block").to_numpy()
    starts = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1])))
    several = np.minimum.reduceat(word, starts) != np.maximum.reduceat(word, starts)
    return table.filter(pa.array(np.repeat(several, np.diff(np.append(starts, len(word))))))


def remainders(table: pa.Table) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Hashes of what remains of each row's word, with a letter left out or none, and their rows.

    Comes once for rows that ask and once for all rows.  Two rows of a block share a hash if one
    becomes the other by leaving out a letter, or if both are equal but for the letter in one
    place.
    """
    words = table.column("word").combine_chunks()
    offsets = np.frombuffer(words.buffers()[1], dtype=np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
    letters = np.frombuffer(words.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]].astype(np.uint64)
    offsets -= offsets[0]
    up, down = (_powers(b, len(letters) + 2) for b in (_BASE, _INVERSE))
    sums = np.zeros(len(letters) + 1, dtype=np.uint64)
    np.cumsum((letters + np.uint64(1)) * up[: len(letters)], out=sums[1:])
    block = mix(table.column("block").to_numpy().view(np.uint64))
    start, end = (offsets[:-1] + table.column(c).to_numpy() for c in ("start", "end"))

    sizes = end - start
    row = np.repeat(np.arange(len(words)), sizes)
    k = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at, first = start[row] + k, start[row]
    without = (sums[at] - sums[first]) * down[first] + (sums[end[row]] - sums[at + 1]) * down[first + 1] + block[row]
    whole = (sums[end] - sums[start]) * down[start] + block
    replaced = mix(without + (k.astype(np.uint64) + np.uint64(1)) * np.uint64(_INVERSE))
    shorter, longer = np.uint64(0x1B873593), np.uint64(0xCC9E2D51)

    def side(less: np.uint64, all_: np.uint64, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        some = rows[row]
        keys = replaced[some], mix(without[some] ^ less), mix(whole[rows] ^ all_)
        return np.concatenate(keys), np.concatenate((row[some], row[some], np.flatnonzero(rows)))

    asks = table.column("asks").to_numpy()
    return side(shorter, longer, asks), side(longer, shorter, np.ones(len(asks), dtype=bool))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _matches(a: np.ndarray, a_rows: np.ndarray, b: np.ndarray, b_rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows of equal hashes, each two different rows once."""
    order = np.argsort(b)
    b, b_rows = b[order], b_rows[order]
    low, high = np.searchsorted(b, a), np.searchsorted(b, a, side="right")
    n = high - low
    place = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
    own, near = np.repeat(a_rows, n), b_rows[place]
    different = own != near
    pairs = np.unique(own[different] << 32 | near[different])
    return pairs >> 32, pairs & 0xFFFFFFFF


def one_edit_apart(a: bytes, b: bytes) -> bool:
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)) :] == b[k + 1 :]


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where each word's form leads to in the end.

    Every turn doubles the steps taken.  Each step leads to a word FORM_RATIO times as frequent,
    so there are few, and never a circle.
    """
    found = forms.withColumnRenamed("form", "root")
    while True:
        ahead = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = found.join(ahead, "root", "left").select("word", "root", "next").checkpoint()
        found = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next is not null").isEmpty():
            return found
