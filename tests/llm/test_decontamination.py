"""Benchmark passages in documents, against a plain search."""

import hashlib
import random
import re

import pytest

from tablecheck.llm import decontamination


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items):
    out = []
    for doc, text in docs:
        words, hit, found = plain_words(text), set(), set()
        for item, passage in items:
            own = plain_words(passage)
            k = min(13, len(own))
            runs = {tuple(own[i : i + k]) for i in range(len(own) - k + 1)} if k else set()
            for i in range(len(words) - k + 1):
                if tuple(words[i : i + k]) in runs:
                    hit.update(range(i, i + k))
                    if item is not None:
                        found.add(item)
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        bad = len(hit) > 0 and 20 * len(hit) >= len(words)
        out.append((doc, len(words), len(hit), len(found), digest, bad))
    return sorted(out, key=str)


@pytest.mark.parametrize("pass_bytes", [1 << 26, 700])
def test_same_as_plain_search(spark, monkeypatch, pass_bytes):
    monkeypatch.setattr(decontamination, "PASS_BYTES", pass_bytes)
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["É", "ñu", "x-y", "don't"]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([0, 1, 2, 5, 12, 13, 14, 30])))) for i in range(30)]
    items = [(i, t if len(t.split()) != 1 else "unique" + str(i)) for i, t in items]
    items += [items[3], (None, items[5][1]), (77, None), (78, "?!"), (9, "Another text under a used id " * 3)]
    docs = [(1, None), (2, ""), (3, "unique1"), (None, items[7][1])]
    for i in range(60):
        text = rng.choices(words, k=rng.randint(0, 300))
        for _ in range(rng.randint(0, 3)):
            passage = (rng.choice(items)[1] or "").upper().split()
            cut = rng.randint(0, 3)
            at = rng.randint(0, len(text))
            text[at:at] = passage[cut:]
        docs.append((i + 4, ", ".join(text)))
    docs.append(docs[20])
    table = spark.createDataFrame([(d, t, 0) for d, t in docs], "doc_id long, text string, items int").repartition(3)
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.contamination(table, bench)
    assert sorted((tuple(r) for r in got.collect()), key=str) == brute_force(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.contamination(docs, none).first()["contaminated"] is False
    assert decontamination.contamination(docs.limit(0), none).count() == 0
