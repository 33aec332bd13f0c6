"""SimHash groups against a comparison of all pairs."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tablecheck.llm import simhash_groups
from tablecheck.llm.blocks import whole_blocks


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    k = min(4, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + k]), 42) for i in range(len(words) - k + 1)] if k else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, radius=4):
    group = list(range(len(prints)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, j in itertools.combinations(range(len(prints)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= radius:
            group[root(i)] = root(j)
    return [root(i) for i in range(len(prints))]


def corpus(seed=3):
    """Random texts made up for the test: copies, near copies, short and odd ones."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)] + ["É", "ñu", "\x1c"]
    texts = [None, "", " \n\t", "one", "ONE", "a b c", "a  b\r\nc", "a b c d", "É é", " "]
    for _ in range(15):
        base = rng.choices(words, k=rng.randint(5, 400))
        for edits in range(rng.randint(1, 8)):
            near = list(base)
            for _ in range(edits):
                near[rng.randrange(len(near))] = rng.choice(words)
            texts.append(rng.choice([" ", "\n", "  "]).join(near))
    rows = [(i * 3 + 1, t) for i, t in enumerate(texts)]
    return [*rows, rows[12], (None, texts[12]), (None, "alone in its row")]


@pytest.mark.parametrize("block, part", [(50_000, 10_000), (3, 2)])
def test_same_groups_as_all_pairs(spark, monkeypatch, block, part):
    monkeypatch.setattr(simhash_groups, "BLOCK_ROWS", block)
    monkeypatch.setattr(simhash_groups, "PART_ROWS", part)
    rows = corpus()
    prints = [plain_fingerprint(t) for _, t in rows]
    roots = components(prints)
    least = {r: min((d for (d, _), x in zip(rows, roots) if x == r and d is not None), default=None) for r in roots}
    docs = spark.createDataFrame([(d, t, 1, "x") for d, t in rows], "doc_id long, text string, print int, block string")
    got = simhash_groups.near_copy_groups(docs.repartition(4))
    assert got.columns == ["doc_id", "fingerprint", "component_id"]
    expected = [(d, f"{p:016x}", least[r]) for (d, _), p, r in zip(rows, prints, roots)]
    assert len(set(roots)) < len(set(prints))
    assert sorted((tuple(r) for r in got.collect()), key=str) == sorted(expected, key=str)


def test_empty_table(spark):
    assert simhash_groups.near_copy_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_every_pair_within_the_radius_shares_a_block():
    masks = simhash_groups.covering_masks()
    assert len(masks) == 31
    for bits in itertools.combinations(range(64), 4):
        differ = sum(1 << b for b in bits)
        assert any(not differ & m for m in masks)


def test_dense_block_gives_few_links():
    """2,048 fingerprints made up of the same 11 free bits: one group, one link for each."""
    prints = np.arange(2048, dtype=np.uint64) << np.uint64(7)
    a, b = simhash_groups.linked_rows(prints, np.zeros(2048, dtype=np.int64))
    assert len(a) == 2047 and set(b.tolist()) | {0} == set(prints.tolist())


def test_very_long_text_counts_every_shingle(monkeypatch):
    monkeypatch.setattr(simhash_groups, "CHUNK", 1000)
    text = " ".join(str(i * i % 9973) for i in range(60_000))
    assert simhash_groups.fingerprint(text.encode()) == plain_fingerprint(text)


def test_blocks_stay_whole_and_large_ones_are_marked():
    keys = np.sort(np.random.default_rng(1).choice([1, 2, 2, 2, 2, 2, 3, 4, 5, 6], 500))
    batches = [pa.record_batch({"k": keys[i : i + 13], "n": np.arange(i, min(i + 13, 500))}) for i in range(0, 500, 13)]
    seen, whole = [], []
    for table, large in whole_blocks(iter(batches), "k", 60):
        seen += table.column("n").to_pylist()
        found = set(table.column("k").to_pylist())
        assert not large or found == {2}
        whole += [] if large else sorted(found)
    assert seen == list(range(500)) and sorted(set(whole)) == whole and 1 in whole
