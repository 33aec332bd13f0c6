"""The n-gram Jaccard join against a comparison of all pairs."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tablecheck.llm import jaccard_join
from tablecheck.llm.words import Splitter


def brute_force(rows):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        k = min(5, len(words))
        sets.append({tuple(words[i : i + k]) for i in range(len(words) - k + 1)} if words else set())
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group[root(i)] = root(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            least[root(i)] = min(doc, least.get(root(i), doc))
    return sorted(
        ((d, len(sets[i]), least.get(root(i)) if sets[i] else d) for i, (d, _) in enumerate(rows)), key=str
    )


def corpus(seed=5):
    """Random texts made up for the test: copies, near copies at many distances, shared passages."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)] + ["É", "ñu", "\x1c", "a b"]
    passage = rng.choices(words, k=40)
    texts = [None, "", " \t\n", "one", "One", "a b c d", "a b  c\nD", "a b c d e", "A B C D e"]
    for _ in range(25):
        base = rng.choices(words, k=rng.randint(6, 150))
        for edits in range(rng.randint(1, 9)):
            near = list(base)
            for _ in range(edits):
                near[rng.randrange(len(near))] = rng.choice(words)
            texts.append(" ".join(near[rng.randint(0, 2) :]))
        texts.append("\n".join([" ".join(base[:30]), " ".join(passage), " ".join(rng.choices(words, k=20))]))
    rows = [(i * 3 + 1, t) for i, t in enumerate(texts)]
    return [*rows, rows[12], (None, texts[12]), (None, "alone in its row without an id")]


@pytest.mark.parametrize("block, last", [(128, 100_000), (4, 5)])
def test_same_groups_as_all_pairs(spark, monkeypatch, block, last):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", block)
    monkeypatch.setattr(jaccard_join, "LAST_SHINGLES", last)
    rows = corpus()
    docs = spark.createDataFrame([(d, t, "x", 0) for d, t in rows], "doc_id long, text string, block string, n int")
    got = jaccard_join.near_duplicate_groups(docs.repartition(5))
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted((tuple(r) for r in got.collect()), key=str) == brute_force(rows)


def test_empty_table(spark):
    assert jaccard_join.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_trie_finds_every_group_of_sets():
    rows = list(enumerate(t for _, t in corpus(9) if t and t.strip()))
    none = np.zeros(0, dtype=np.uint64)
    words = next(Splitter().split(pa.array([t for _, t in rows])))
    sets = [jaccard_join.ordered_set(words.hashes[a:b], none) for a, b in zip(words.bounds, words.bounds[1:])]
    group = list(range(len(sets)))
    for i, j in jaccard_join.linked_sets(sets):
        group = [group[j] if g == group[i] else g for g in group]
    expected = brute_force(rows)
    mine = [min(k for k, g in enumerate(group) if g == group[i]) for i in range(len(sets))]
    assert sorted(((i, len(sets[i]), m) for i, m in enumerate(mine)), key=str) == expected


def test_packed_sets_keep_order_and_high_bytes():
    shingles = np.array([0, 1 << 20, (1 << 63) + 5, (1 << 64) - 1], dtype=np.uint64)
    kept = jaccard_join.unpacked(jaccard_join.packed(shingles))
    assert kept.tolist() == [int(x) >> 16 << 16 for x in shingles.tolist()]
    assert len(jaccard_join.unpacked(jaccard_join.packed(shingles[:0]))) == 0
