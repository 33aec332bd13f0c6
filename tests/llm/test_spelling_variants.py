"""Spelling variants against a comparison of all pairs of words."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tablecheck.llm import spelling_variants
from tablecheck.llm.spelling_variants import one_edit_apart, pivots


def distance_is_one(a, b):
    """By trying every edit of the longer word."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(rows):
    counts = Counter()
    for doc, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if doc is None else doc}:{word}".encode())
            if h % 31 == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1 :]
            if len(word) >= 7:
                counts[word] += 1
    counts = {w: n for w, n in counts.items() if n >= 2}
    near = {w: [v for v in counts if abs(len(v) - len(w)) < 2 and distance_is_one(v, w)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= 10 * counts[w] else None
    out = []
    for w in counts:
        root = w
        while form[root] is not None:
            root = form[root]
        out.append((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return sorted(out)


def corpus(seed=6):
    """Random words made up for the test, with misspellings, repeated letters and odd characters."""
    rng = random.Random(seed)
    letters = "abcdeéÿ×"
    base = ["".join(rng.choices(letters, k=rng.randint(7, 12))) for _ in range(60)]
    base += ["a" * k for k in range(7, 16)] + ["abababab", "babababa", "ababababa", "x" * 300, "x" * 299 + "y", "x" * 301]
    words = []
    for k, w in enumerate(base):
        words += [w] * (2 + 300 * (k % 3 == 0))
        for _ in range(12):
            i, c = rng.randrange(len(w)), rng.choice(letters)
            v = rng.choice([w[:i] + c + w[i + 1 :], w[:i] + c + w[i:], w[:i] + w[i + 1 :]])
            words += [v] * rng.choice([1, 2, 2, 3, 25])
            i = rng.randrange(len(v))
            words += [v[:i] + c + v[i + 1 :]] * 2
    rng.shuffle(words)
    texts = [rng.choice([" ", "-", "1", "\n"]).join(words[i : i + 40]) for i in range(0, len(words), 40)]
    texts[3] = texts[3].upper()
    return [*enumerate(texts), (7, texts[7]), (None, texts[8]), (900, None), (901, ""), (902, "short words only")]


@pytest.mark.parametrize("block", [200_000, 5])
def test_same_variants_as_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling_variants, "BLOCK_ROWS", block)
    monkeypatch.setattr(spelling_variants, "COUNT_WORDS", 10 * block)
    rows = corpus()
    docs = spark.createDataFrame([(d, t, 0, "x") for d, t in rows], "doc_id long, text string, n int, word string")
    got = spelling_variants.spelling_variants(docs.repartition(3))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    expected = plain_variants(rows)
    assert any(r[1] and r[1] != r[2] for r in expected)
    assert sorted(tuple(r) for r in got.collect()) == expected


def test_tables_without_words(spark):
    for rows in ([], [(1, None), (2, "a b c")]):
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        assert spelling_variants.spelling_variants(docs).count() == 0


def test_pivots_are_the_cheapest_that_do_not_overlap():
    rng = random.Random(1)
    for _ in range(300):
        costs = {p: rng.randint(1, 9) for p in rng.sample(range(9), rng.randint(3, 6))}
        a, b = pivots(costs)
        assert a + 2 <= b
        assert costs[a] + costs[b] == min(costs[x] + costs[y] for x in costs for y in costs if x + 2 <= y)


def test_one_edit_apart_by_every_edit():
    rng = random.Random(2)
    words = ["".join(rng.choices("ab", k=rng.randint(1, 5))).encode() for _ in range(80)]
    for a in words:
        for b in words:
            assert one_edit_apart(a, b) == (abs(len(a) - len(b)) < 2 and distance_is_one(a, b))


def test_any_word_one_edit_away_is_in_a_block_that_the_word_asks_for():
    rng, counts = np.random.default_rng(3), np.zeros(1 << 16, dtype=np.int64)
    counts[:] = rng.integers(1, 6, 1 << 16)
    for _ in range(3000):
        word = rng.choice(list(b"abc"), rng.integers(7, 12)).astype(np.uint8).tobytes()
        i, c = int(rng.integers(len(word))), b"abcd"[int(rng.integers(4)) :][:1]
        for other in (word[:i] + c + word[i + 1 :], word[:i] + c + word[i:]):
            if other != word:
                a, b = spelling_variants.index_rows(word, counts), spelling_variants.index_rows(other, counts)
                asked = {x[0] for x in a if x[3]} & {x[0] for x in b} or {x[0] for x in b if x[3]} & {x[0] for x in a}
                assert asked
