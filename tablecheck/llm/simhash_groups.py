"""Finds near copies by SimHash fingerprints that differ in few bits, and misses none.

Every document gets a 64-bit fingerprint of its word shingles.  Fingerprints within RADIUS
bits of each other are found by covering locality-sensitive hashing: each of 2**(RADIUS+1)-1
tables looks at about half of the bits, and the bits are dealt to the tables in such a way
that for any RADIUS bits there is a table that looks at none of them.  Two fingerprints within
the radius therefore fall into one block of some table, whatever bits they differ in.

1. compute the fingerprints, and keep each different one once,
2. deal them to the blocks of all tables,
3. within each block, compare whole fingerprints and keep links that connect all alike,
4. name each connected group by its smallest document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecheck.llm.blocks import whole_blocks
from tablecheck.llm.components import connected_components
from tablecheck.llm.words import pieces

SHINGLE_WORDS = 4
HASH_SEED = 42
BITS = 64
#: Fingerprints link when they differ in at most so many bits.
RADIUS = 4
#: Fingerprints that one task compares at a time; larger blocks are compared part by part.
BLOCK_ROWS = 50_000
PART_ROWS = 10_000
#: Shingles that are hashed at a time.
CHUNK = 1 << 18

_SPACES = re.compile(rb" {2,}")
_TO_SPACE = bytes(0x20 if 0x09 <= b <= 0x0D else b for b in range(256))


def near_copy_groups(documents: DataFrame) -> DataFrame:
    """One row (doc_id, fingerprint, component_id) for each row of ``documents``.

    ``documents`` needs doc_id and text; other columns are ignored.  ``fingerprint`` has 16
    hexadecimal digits; ``component_id`` is the smallest doc_id that links lead to, its own
    included.  A text of fewer than SHINGLE_WORDS words is one shingle; a null text, or one
    without words, has fingerprint zero and links like any other.  Repeated rows stay
    repeated.  A null doc_id takes part with its text, but names no group.
    """
    prints = (
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .mapInArrow(_fingerprints, "doc_id long, print long")
        .checkpoint()
    )
    groups = prints.groupBy("print").agg(F.min("doc_id").alias("least"), F.count("*").alias("copies")).checkpoint()
    joined = connected_components(links(groups.select("print"))).withColumnRenamed("node", "print")
    joined = joined.join(groups, "print").select("print", "component", "least").checkpoint()
    roots = joined.groupBy("component").agg(F.min("least").alias("root"))
    alone = groups.where("copies > 1").join(joined, "print", "left_anti").select("print", F.col("least").alias("root"))
    names = joined.join(roots, "component").select("print", "root").unionByName(alone)
    return prints.join(names, "print", "left").select(
        "doc_id",
        F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        F.coalesce("root", "doc_id").alias("component_id"),
    )


def fingerprint(text: bytes) -> int:
    """The SimHash of a text's shingles, which count as often as they occur.

    A bit is set if it is set in more than half of the shingles' hashes.
    """
    line = _SPACES.sub(b" ", text.lower().translate(_TO_SPACE)).strip(b" ")
    if not line:
        return 0
    breaks = np.flatnonzero(np.frombuffer(line, dtype=np.uint8) == 0x20)
    starts, ends = np.append(0, breaks + 1), np.append(breaks, len(line))
    width = min(SHINGLE_WORDS, len(starts))
    starts, ends = starts[: len(starts) - width + 1], ends[width - 1 :]
    counts = np.zeros(BITS, dtype=np.int64)
    for k in range(0, len(starts), CHUNK):
        spans = zip(starts[k : k + CHUNK].tolist(), ends[k : k + CHUNK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], HASH_SEED) for a, b in spans], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, BITS // 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch):
            texts = piece.column("text").cast(pa.binary())
            made = np.array([fingerprint(t.as_py() or b"") for t in texts], dtype=np.uint64)
            yield pa.record_batch({"doc_id": piece.column("doc_id"), "print": made.view(np.int64)})


def covering_masks() -> list[int]:
    """The bits that each table looks at: for any RADIUS bits, some table looks at none of them.

    Bit i gets a vector of RADIUS+1 binary digits other than zero.  The table of vector v looks
    at the bits whose vector has an odd number of digits in common with v.  The vectors of
    RADIUS bits never span all vectors, so some v is orthogonal to all of them.
    """
    vectors = 2 ** (RADIUS + 1) - 1
    return [
        sum(1 << bit for bit in range(BITS) if ((1 + bit % vectors) & v).bit_count() % 2)
        for v in range(1, vectors + 1)
    ]


def links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints within RADIUS bits of each other.

    ``prints`` has one column, print, without repeated values.  Within a block a fingerprint
    that is already connected is not linked again, so a dense block gives about one link for
    each member.  Blocks of more than BLOCK_ROWS are cut into parts, and all pairs of parts
    are compared.
    """
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in covering_masks()]
    masked = F.array(*[F.xxhash64(F.lit(k), F.col("print").bitwiseAND(F.lit(m))) for k, m in enumerate(signed)])
    blocks = prints.select("print", F.explode(masked).alias("block"))
    found = _compared(blocks, BLOCK_ROWS).checkpoint()
    large = found.where("b is null").select(F.col("a").alias("print"), "block")
    if not large.isEmpty():
        sizes = large.groupBy("block").agg(F.ceil(F.count("*") / PART_ROWS).alias("parts"))
        part = F.pmod(F.xxhash64("print", "block"), F.col("parts"))
        parts = large.join(sizes, "block").withColumn("part", part)
        other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
        pairs = parts.withColumn("other", other).select(
            "print", F.xxhash64("block", F.least("part", "other"), F.greatest("part", "other")).alias("block")
        )
        found = found.unionByName(_compared(pairs, None)).checkpoint()
    return found.where("b is not null").select("a", "b")


def _compared(blocks: DataFrame, most: int | None) -> DataFrame:
    """(a, b, null) for links within blocks; (print, null, block) for members of large blocks."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, large in whole_blocks(batches, "block", most or 1 << 62):
            prints, keys = table.column("print").to_numpy(), table.column("block").to_numpy()
            if large:
                none = pa.nulls(len(prints), pa.int64())
                yield pa.record_batch({"a": prints, "b": none, "block": keys})
                continue
            a, b = linked_rows(prints.view(np.uint64), keys)
            none = pa.nulls(len(a), pa.int64())
            yield pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64), "block": none})

    n = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = blocks.repartition(n, "block").sortWithinPartitions("block")
    return dealt.mapInArrow(rows, "a long, b long, block long")


def linked_rows(prints: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of fingerprints that connect all alike ones of each block, from sorted blocks."""
    bounds = np.flatnonzero(np.concatenate(([True], blocks[1:] != blocks[:-1], [True])))
    sizes = np.diff(bounds)
    twos = bounds[:-1][sizes == 2]
    close = np.bitwise_count(prints[twos] ^ prints[twos + 1]) <= RADIUS
    a, b = [prints[twos[close]]], [prints[twos[close] + 1]]
    for start, size in zip(bounds[:-1][sizes > 2].tolist(), sizes[sizes > 2].tolist()):
        apart = prints[start : start + size]
        while len(apart) > 1:
            near, apart = [apart[0]], apart[1:]
            while near and len(apart):
                own = near.pop()
                close = np.bitwise_count(apart ^ own) <= RADIUS
                if close.any():
                    found, apart = apart[close], apart[~close]
                    a.append(np.full(len(found), own))
                    b.append(found)
                    near.extend(found)
    return np.concatenate(a), np.concatenate(b)
