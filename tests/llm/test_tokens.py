"""Encoding, decoding and token counts, against the tokenizers library."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tablecheck.llm import bpe, token_counts


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    made = ["".join(rng.choices("aaabcdehilnorst  \n\t'A0é漢 #", k=rng.randint(0, 60))) for _ in range(500)]
    return [*made, None, "", "a" * 30_000, "<|endoftext|>x <|endoftext|>", " \n  " * 500, made[0]]


def test_same_tokens_as_the_library(spark, path, texts):
    library = Tokenizer.from_file(path)
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids int").repartition(3)
    expected = []
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        back = library.decode(ids, skip_special_tokens=False)
        expected.append(
            (i, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(back.encode()).hexdigest())
        )
    assert sorted(tuple(r) for r in bpe.encoding_digests(docs, path).collect()) == expected


def test_small_merges_by_hand():
    automaton = bpe.Automaton({"a": 0, "b": 1, "aa": 2, "ab": 3, "aab": 4}, [("a", "a"), ("a", "b"), ("aa", "b")], {})
    assert automaton.encode_word(b"aaa") == [2, 0]
    assert automaton.encode_word(b"aaab") == [2, 3]
    assert automaton.encode_word(b"aab") == [4]
    with pytest.raises(ValueError):
        automaton.encode_word(b"ac")


def test_every_context_limit(spark, path, texts, monkeypatch):
    monkeypatch.setattr(token_counts, "BLOCK_LENGTHS", 7)
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    library = Tokenizer.from_file(path)
    lengths = [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
    got = {r["length"]: r for r in token_counts.token_count_report(docs, path).collect()}
    assert set(got) == set(lengths)
    for limit, row in got.items():
        assert row["n_documents"] == lengths.count(limit)
        assert row["documents_at_least"] == sum(n >= limit for n in lengths)
        assert row["tokens_kept"] == sum(min(n, limit) for n in lengths)
        assert row["tokens_total"] == sum(lengths)
        assert row["share_within"] == pytest.approx(sum(n <= limit for n in lengths) / len(lengths))
    assert token_counts.token_count_report(docs.limit(0), path).count() == 0
