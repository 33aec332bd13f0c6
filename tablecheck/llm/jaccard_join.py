"""Finds documents that share most of their word n-grams, by joining tries of n-gram sets.

Each document becomes the set of its distinct five-word shingles, as 64-bit hashes in one
global order in which the most repeated shingles of the corpus come last.  Two sets that
are alike must then share some of their first shingles, and those are mostly rare ones, so
only a small part of the corpus meets again:

1. count the most repeated shingles (a table of fixed size),
2. group equal sets, and keep the first shingles of one set of each group,
3. put sets that share a first shingle into a block,
4. within each block, store the whole sets in a trie and look every set up in it.

The result is exact but for hash collisions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecheck.llm.components import connected_components
from tablecheck.llm.counting import most_frequent
from tablecheck.llm.words import Splitter, windows

SHINGLE_WORDS = 5
#: Two sets link when 100 * intersection >= PERCENT * union.
PERCENT = 80
#: So many of the most repeated shingles come last in the global order.  Any value gives the
#: same links; it bounds what is broadcast (8 bytes each).
LAST_SHINGLES = 400_000
#: First shingles of a set that any set like it shares, in percent of the set.  More of them
#: means more rows to match, and fewer sets that match by chance.
SHARED_PERCENT = 10
#: Sets that one trie holds.
BLOCK_SETS = 128
#: Bytes of each shingle's hash that whole sets are compared by.  Two sets of 1,000 shingles
#: then share one by chance with a probability of about 10**-8.
PACKED_BYTES = 6
#: Ids up to this number are broadcast (8 bytes each); more are joined by a shuffle.
BROADCAST_IDS = 2_000_000
#: Shingles that one task counts at a time.
COUNT_SHINGLES = 4_000_000


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """One row (doc_id, n_shingles, component_id) for each row of ``documents``.

    ``documents`` needs doc_id and text; other columns are ignored.  ``n_shingles`` is the
    size of the document's set and ``component_id`` the smallest doc_id that links lead to.
    A document with fewer than five words has its whole word sequence as its only shingle.
    One with a null text or no word has an empty set and links with nothing; its
    component_id is its own doc_id.  Repeated rows stay repeated.  A null doc_id takes part
    with its text, but names no group.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    last = most_repeated_shingles(texts)
    sets = texts.mapInArrow(
        _first_shingles(last), "doc_id long, set_id long, n_shingles long, firsts array<long>"
    ).checkpoint()
    groups = (
        sets.where("set_id is not null")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("firsts").alias("firsts"))
    )
    names, linked = groups.select("set_id", "doc_id").checkpoint(), _links(texts, groups, last)
    joined = connected_components(linked).withColumnRenamed("node", "set_id").join(names, "set_id").checkpoint()
    least = joined.groupBy("component").agg(F.min("doc_id").alias("least"))
    joined = joined.join(least, "component").select("set_id", "least")
    names = names.join(joined, "set_id", "left").select("set_id", F.coalesce("least", "doc_id").alias("least"))
    return (
        sets.select("doc_id", "set_id", "n_shingles")
        .join(names, "set_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))
    )


def most_repeated_shingles(texts: DataFrame) -> np.ndarray:
    """Hashes of the most repeated shingles, up to LAST_SHINGLES of them, ascending.

    Every document is counted.  A shingle that occurs once in all that a task counts at a
    time adds nothing; this only affects the order in which shingles are looked at.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter, held, size = Splitter(), [], 0

        def repeated() -> pa.RecordBatch:
            hashes, copies = np.unique(np.concatenate(held), return_counts=True)
            some = copies > 1
            return pa.record_batch({"shingle": hashes[some].view(np.int64), "copies": copies[some]})

        for batch in batches:
            for words in splitter.split(batch.column("text")):
                # Runs of words across two documents are few, and harmless in these counts.
                held.append(windows(words.hashes, SHINGLE_WORDS))
                size += len(held[-1])
                if size >= COUNT_SHINGLES:
                    yield repeated()
                    held, size = [], 0
        if held:
            yield repeated()

    counted = texts.select("text").mapInArrow(count, "shingle long, copies long")
    counted = counted.groupBy("shingle").agg(F.sum("copies").alias("copies")).where("copies > 2").checkpoint()
    top = most_frequent(counted, "copies", LAST_SHINGLES).select("shingle").toArrow()
    return np.sort(top.column("shingle").to_numpy().view(np.uint64))


def ordered_set(hashes: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A document's distinct shingles in the global order, as ascending 64-bit numbers.

    The top bit marks the most repeated shingles, so that they sort after all others.
    """
    if not len(hashes):
        return hashes
    found = windows(hashes, min(SHINGLE_WORDS, len(hashes)))
    if len(last):
        common = last[np.minimum(np.searchsorted(last, found), len(last) - 1)] == found
    else:
        common = np.zeros(len(found), dtype=bool)
    found = (found >> np.uint64(1)) | (common.astype(np.uint64) << np.uint64(63))
    found.sort()
    return found[np.concatenate(([True], found[1:] != found[:-1]))]


def _set_id(shingles: np.ndarray) -> int:
    """A hash of a whole set."""
    return int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def packed(shingles: np.ndarray) -> bytes:
    """The highest PACKED_BYTES of each shingle, which keep the global order."""
    return shingles.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :PACKED_BYTES].tobytes()


def unpacked(data: bytes) -> np.ndarray:
    """The shingles that ``packed`` made, with zeros for the bytes left out."""
    own = np.frombuffer(data, dtype=np.uint8).reshape(-1, PACKED_BYTES)
    whole = np.zeros((len(own), 8), dtype=np.uint8)
    whole[:, :PACKED_BYTES] = own
    return whole.view(">u8").ravel().astype(np.uint64)


def _n_first(n: int) -> int:
    """How many first shingles surely hold SHARED_PERCENT of n that a set alike has as well.

    Such a set lacks at most ``n - ceil(n * PERCENT / 100)`` of the n shingles.
    """
    return min(n, n - -(-n * PERCENT // 100) + max(1, -(-n * SHARED_PERCENT // 100)))


def _first_shingles(last: np.ndarray):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = Splitter()
        for batch in batches:
            for words in splitter.split(batch.column("text")):
                ids, sizes, firsts = [], [], []
                for i in range(len(words)):
                    found = ordered_set(words.hashes[words.bounds[i] : words.bounds[i + 1]], last)
                    ids.append(_set_id(found) if len(found) else None)
                    sizes.append(len(found))
                    firsts.append(found[: _n_first(len(found))])
                ends = np.cumsum([0, *map(len, firsts)], dtype=np.int32)
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id").slice(words.first, len(words)),
                        "set_id": pa.array(ids, pa.int64()),
                        "n_shingles": pa.array(sizes, pa.int64()),
                        "firsts": pa.ListArray.from_arrays(ends, np.concatenate(firsts).view(np.int64)),
                    }
                )

    return rows


def _links(texts: DataFrame, groups: DataFrame, last: np.ndarray) -> DataFrame:
    """Links (a, b) between set ids that connect all sets alike."""
    n = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shared = (
        groups.select("set_id", "n_shingles", F.explode("firsts").alias("shingle"))
        .repartition(n, "shingle")
        .sortWithinPartitions("shingle", "set_id")
        .mapInArrow(_shared_firsts, "set_id long, n_shingles long, block long")
        .groupBy("set_id", "n_shingles", "block")
        .count()
        .checkpoint()
    )
    # A set alike has PERCENT of this one's size at least, and shares SHARED_PERCENT of that.
    enough = (
        shared.groupBy("set_id", "n_shingles")
        .agg(F.sum("count").alias("shared"))
        .where(F.col("shared") * 10_000 >= F.col("n_shingles") * (SHARED_PERCENT * PERCENT))
        .select("set_id")
    )
    members = shared.select("set_id", "block").join(enough, "set_id")
    blocks = members.groupBy("block").agg(F.count("*").alias("n"), F.min("set_id").alias("centre")).where("n > 1")
    members = (
        members.join(blocks, "block")
        .withColumn("parts", F.ceil(F.col("n") / BLOCK_SETS))
        .withColumn("part", F.pmod(F.xxhash64("set_id"), F.col("parts")))
        .checkpoint()
    )
    whole = _whole_sets(texts, groups, members.select("set_id").distinct(), last).checkpoint()

    # Each part of a large block also gets the block's centre, which links the parts.
    large = members.where("parts > 1")
    asks = F.lit(True).alias("asks")
    placed = members.select("block", "set_id", "part", F.lit(0).cast("long").alias("other"), asks)
    centres = large.select("block", F.col("centre").alias("set_id"), "part", F.lit(0).cast("long").alias("other"), asks)
    found = _trie_join(placed.unionByName(centres.distinct()).distinct(), whole).checkpoint()
    if large.isEmpty():
        return found

    # Sets of a large block that are not yet connected to its centre meet all of its parts.
    names = connected_components(found)
    apart = (
        large.join(names.withColumnsRenamed({"node": "set_id", "component": "own"}), "set_id", "left")
        .join(names.withColumnsRenamed({"node": "centre", "component": "main"}), "centre", "left")
        .where("own is null or main is null or own <> main")
        .select("block", "set_id", F.col("part").alias("other"), "parts")
        .checkpoint()
    )
    asking = apart.select("block", "set_id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "other", asks)
    asked = large.select("block", "set_id", "part").join(apart.select("block", "other").distinct(), "block")
    met = asking.unionByName(asked.withColumn("asks", F.lit(False)))
    met = met.groupBy("block", "part", "other", "set_id").agg(F.max("asks").alias("asks"))
    return found.unionByName(_trie_join(met, whole)).checkpoint()


def _shared_firsts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by shingle, those whose shingle two sets have; block: the first of them."""
    held = None
    for batch in batches:
        rows = [batch.column(c).to_numpy() for c in ("set_id", "n_shingles", "shingle")]
        if held is not None:
            rows = [np.concatenate(x) for x in zip(held, rows)]
        ids, sizes, shingles = rows
        if not len(ids):
            continue
        starts = np.flatnonzero(np.concatenate(([True], shingles[1:] != shingles[:-1])))
        lengths = np.diff(np.append(starts, len(ids)))
        blocks = np.repeat(ids[starts], lengths)
        shared = np.repeat(lengths, lengths) > 1
        # The last shingle may go on in the next batch: its first row, or two, wait for it.
        tail = starts[-1]
        waits = len(ids) - tail == 1
        held = [x[tail : tail + 1] for x in rows]
        if not waits:
            # The first row is passed on once; a marker size keeps it from being sent again.
            held[1] = np.array([-1])
        shared &= sizes >= 0
        yield pa.record_batch({"set_id": ids[shared], "n_shingles": sizes[shared], "block": blocks[shared]})


def _whole_sets(texts: DataFrame, groups: DataFrame, wanted: DataFrame, last: np.ndarray) -> DataFrame:
    """(set_id, shingles) of the wanted set ids, from the text of one document of each.

    Rows of a repeated doc_id may add others, or the same again, which changes no link.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = Splitter()
        for batch in batches:
            for words in splitter.split(batch.column("text")):
                found = [
                    ordered_set(words.hashes[words.bounds[i] : words.bounds[i + 1]], last) for i in range(len(words))
                ]
                yield pa.record_batch(
                    {
                        "set_id": pa.array([_set_id(x) for x in found], pa.int64()),
                        "shingles": pa.array([packed(x) for x in found], pa.binary()),
                    }
                )

    ids = groups.select("set_id", "doc_id").join(wanted, "set_id", "left_semi").select("doc_id").checkpoint()
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    some = texts.join(ids.withColumnRenamed("doc_id", "id"), F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")
    sets = some.select("text").mapInArrow(rows, "set_id long, shingles binary")
    return sets


def _trie_join(placed: DataFrame, whole: DataFrame) -> DataFrame:
    """Links between the sets placed in the same part of a block, looking up those that ask."""

    def join(table: pa.Table) -> pa.Table:
        ids = table.column("set_id").to_pylist()
        sets = [unpacked(x) for x in table.column("shingles").to_pylist()]
        found = linked_sets(sets, table.column("asks").to_pylist())
        return pa.table(
            {
                "a": pa.array([ids[i] for i, _ in found], pa.int64()),
                "b": pa.array([ids[j] for _, j in found], pa.int64()),
            }
        )

    return placed.join(whole, "set_id").groupBy("block", "part", "other").applyInArrow(join, "a long, b long")


@dataclass
class Node:
    """A run of shingles that all sets below share, and the range of those sets' sizes."""

    shingles: np.ndarray
    depth: int
    least: int
    most: int
    ends: list[int] = field(default_factory=list)
    below: list[Node] = field(default_factory=list)


def build_trie(sets: list[np.ndarray]) -> Node:
    """A trie of ascending sets; each node holds as long a run as its sets have in common."""
    order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u8").tobytes())

    def common(a: np.ndarray, b: np.ndarray) -> int:
        n = min(len(a), len(b))
        differ = a[:n] != b[:n]
        return int(differ.argmax()) if differ.any() else n

    shared = [common(sets[a], sets[b]) for a, b in zip(order, order[1:])]
    sizes = [len(sets[i]) for i in order]
    root = Node(np.zeros(0, dtype=np.uint64), 0, min(sizes), max(sizes))
    waiting = [(root, 0, len(order))]
    while waiting:
        node, low, high = waiting.pop()
        while low < high and sizes[low] == node.depth:
            node.ends.append(order[low])
            low += 1
        start = low
        for k in range(low, high):
            if k + 1 == high or shared[k] <= node.depth:
                depth = min([sizes[start], *shared[start:k]])
                span = sizes[start : k + 1]
                child = Node(sets[order[start]][node.depth : depth], depth, min(span), max(span))
                node.below.append(child)
                waiting.append((child, start, k + 1))
                start = k + 1
    return root


def linked_sets(sets: list[np.ndarray], asks: list[bool] | None = None) -> list[tuple[int, int]]:
    """Pairs of positions that connect all sets alike, where at least one of the two asks.

    A set goes down the trie with the number of shingles it shares with the path so far.  A
    subtree is left as soon as its remaining shingles can't make up what a link needs.  A
    pair that is already connected through others is not reported again.
    """
    if len(sets) < 2:
        return []
    trie, found, group = build_trie(sets), [], list(range(len(sets)))

    def root(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    for i, own in enumerate(sets):
        if asks is not None and not asks[i]:
            continue
        waiting = [(trie, 0)]
        while waiting:
            node, overlap = waiting.pop()
            left = len(own)
            if len(node.shingles):
                at = np.searchsorted(own, node.shingles)
                overlap += int(np.count_nonzero(own[np.minimum(at, len(own) - 1)] == node.shingles))
                left = len(own) - int(np.searchsorted(own, node.shingles[-1], side="right"))
            size = min(max(node.depth + left, node.least), node.most)
            best = overlap + min(size - node.depth, left)
            if 100 * best < PERCENT * (len(own) + size - best):
                continue
            for j in node.ends:
                if 100 * overlap >= PERCENT * (len(own) + node.depth - overlap) and root(i) != root(j):
                    group[root(i)] = root(j)
                    found.append((i, j))
            waiting.extend((child, overlap) for child in node.below)
    return found
