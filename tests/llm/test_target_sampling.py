"""Importance resampling against a plain computation, feature by feature."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tablecheck.llm import crc, target_sampling


def plain_features(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    grams = [" ".join(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]
    return len(words), [zlib.crc32(g.encode()) % 10_000 for g in grams]


def plain_draw(documents, target):
    found = [(d, *plain_features(t)) for d, t in documents]
    s, t = Counter(b for _, _, f in found for b in f), Counter(b for x in target for b in plain_features(x)[1])
    all_s, all_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (all_s + 10_000) / ((s[b] + 1) * (all_t + 10_000))))
    rows = []
    for d, n, features in found:
        h = int(hashlib.sha256(f"42:{'' if d is None else d}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, features))
        rows.append((d, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n))
    order = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    ranks = {r[0]: k for k, r in enumerate(order[: 5 * len(order) // 100], 1)}
    return sorted(((*r[:4], ranks.get(r[0]) if r[4] >= 20 else None) for r in rows), key=str)


def corpus(n=230, seed=4):
    """Random texts made up for the test, with repeated lines, short lines and odd characters."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(60)] + ["É", "ñu x", "Don't", "UPPER", "x" * 150, "y" * 64]
    lines = [" ".join(rng.choices(words, k=rng.randint(0, 9))) for _ in range(40)] + ["", "-", "one", "One two"]
    texts = [None, "", "\n\n", "a", "a\nb", "a\nb\nc", "a b\n\nc", "\x00a\x7fb", "\r\n".join("abcdefghijklmnopqrstuvwxyz")]
    texts += ["\n".join(rng.choices(lines, k=rng.randint(1, 30))) for _ in range(n)]
    return [(i * 3 + 1, t) for i, t in enumerate(texts)] + [(None, " ".join(words))]


@pytest.mark.parametrize("run", [4 << 20, 50])
def test_same_draw_as_plain_computation(spark, monkeypatch, run):
    monkeypatch.setattr(target_sampling, "RUN_BYTES", run)
    rows = corpus()
    docs = spark.createDataFrame([(d, t, 0, "x") for d, t in rows], "doc_id long, text string, rank int, part string")
    target = [t for _, t in rows[20:30]] + [None, ""]
    got = target_sampling.draw_like_target(docs.repartition(5), spark.createDataFrame([(t,) for t in target], "text string"))
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    expected = plain_draw(rows, target)
    assert sum(r[4] is not None for r in expected) > 5
    assert sorted((tuple(r) for r in got.collect()), key=str) == expected


def test_empty_tables_and_repeated_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert target_sampling.draw_like_target(none, none).count() == 0
    rows = [(1, " ".join("abcdefghijklmnopqrstuvwxyz"))] * 40
    got = target_sampling.draw_like_target(spark.createDataFrame(rows, "doc_id long, text string"), none)
    assert sorted(r["rank"] for r in got.collect() if r["rank"]) == [1, 2]


def test_very_long_text():
    text = "\n".join(f"{i % 977} word {i % 13}" for i in range(100_000))
    segments = target_sampling.Segments(target_sampling.pa.array([text, "b"]))
    times, counts = np.bincount(segments.line), np.zeros(10_000)
    for line, bucket in segments.inside():
        counts += np.bincount(bucket, weights=times[line], minlength=10_000)
    for document, bucket in segments.across():
        assert not document.any()
        counts += np.bincount(bucket, minlength=10_000)
    assert counts.tolist() == np.bincount(plain_features(text)[1] + plain_features("b")[1], minlength=10_000).tolist()


def test_checksums_of_joined_runs():
    parts = [b"", b"a", b"bc", b"x" * 63, b"y" * 64, b"z" * 65, b"q" * 12_345]
    data = np.frombuffer(b"".join(parts), dtype=np.uint8)
    ends = np.cumsum([len(p) for p in parts])
    own = crc.checksums(data, ends - [len(p) for p in parts], ends)
    assert own.tolist() == [zlib.crc32(p) for p in parts]
    for p, c in zip(parts, own):
        both = crc.joined(np.full(len(parts), c), own, np.array([len(q) for q in parts]))
        assert both.tolist() == [zlib.crc32(p + q) for q in parts]
