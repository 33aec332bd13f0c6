"""Byte-pair encoding and decoding with a deterministic automaton.

The automaton reads tokens, and accepts just those token sequences that the merges would
make.  It begins as one state on which every single byte loops.  Each merge of x and y then
adds a gadget: whatever follows x may no longer be y, and wherever x could be read, the
joined token can be read too.  All arcs of one token lead to the same state, so a gadget is
one new state: a copy of the state after x, without the arc y.  A copy is stored as its
original and the arc that it lacks, so 50,000 merges need 50,000 short rows.

Encoding a word means finding the one accepted path whose labels spell the word.  Decoding
writes the labels one after another.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from tablecheck.llm.words import pieces

#: How byte-level tokenizers cut a text into words before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words, and arcs, that a Python worker remembers before it starts afresh.
REMEMBERED = 500_000


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabulary files."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Automaton:
    """The tokens' labels and the transitions between them."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], special: dict[str, int]):
        symbols = _byte_symbols()
        spelled = {token: bytes(symbols[c] for c in token) for token in vocabulary}
        self.special = special
        self.labels = {i: spelled[token] for token, i in vocabulary.items()}
        self.labels |= {i: text.encode() for text, i in special.items()}
        self.tokens = {spelled[c]: vocabulary[c] for c in symbols if c in vocabulary}
        # Of each state but the first: the state that it copies, and the arc that it lacks.
        # State k is made by merge k, as is the token whose ``born`` is k.
        self.copied, self.lacks = [0], [-1]
        self.left = dict.fromkeys(self.tokens.values(), -1)
        self.born = dict.fromkeys(self.tokens.values(), 0)
        self.leads = dict.fromkeys(self.tokens.values(), 0)
        for x, y in merges:
            self._merge(vocabulary[x], vocabulary[y], vocabulary[x + y], spelled[x + y])
        # The length of the longest token that begins with these three bytes.
        self.reach: dict[bytes, int] = {}
        for label in self.tokens:
            self.reach[label[:3]] = max(len(label), self.reach.get(label[:3], 3))
        self.arcs = _Arcs(self)

    def _merge(self, x: int, y: int, joined: int, label: bytes) -> None:
        if x not in self.leads or y not in self.leads or joined in self.leads or not self.allows(self.leads[x], y):
            return  # earlier merges never leave x before y
        after = self.leads[y]
        self.copied.append(self.leads[x])
        self.lacks.append(y)
        self.leads[x] = len(self.copied) - 1
        self.tokens[label] = joined
        self.left[joined], self.born[joined], self.leads[joined] = x, len(self.copied) - 1, after

    def allows(self, state: int, token: int) -> bool:
        """Whether the state has an arc for the token."""
        while state:
            if self.born[token] >= state:
                token = self.left[token]
            elif self.lacks[state] == token:
                return False
            else:
                state = self.copied[state]
        return True

    def encode_word(self, word: bytes) -> list[int]:
        """The tokens of one word.

        Tries the longest token first.  A place that an accepted path has reached is reached
        by no other, so no place is left twice and the time is linear in the word.
        """
        tokens, arcs, leads, reach = self.tokens, self.arcs, self.leads, self.reach
        path: list[int] = []
        starts: list[int] = []
        dead: set[int] = set()
        at, state, size = 0, 0, len(word)
        end = min(size, reach.get(word[:3], 3))
        while at < size:
            while end > at:
                token = tokens.get(word[at:end])
                if token is not None and end not in dead and arcs[state, token]:
                    break
                end -= 1
            if end > at:
                path.append(token)
                starts.append(at)
                at, state = end, leads[token]
                end = min(size, at + reach.get(word[at : at + 3], 3))
            else:
                dead.add(at)
                if not path:
                    raise ValueError(f"the vocabulary can't spell {word!r}")
                path.pop()
                at, end = starts.pop(), at - 1
                state = leads[path[-1]] if path else 0
        return path


class _Arcs(dict):
    """The transition table, (state, token) to whether there is an arc; filled on demand."""

    def __init__(self, automaton: Automaton):
        super().__init__()
        self.automaton = automaton

    def __missing__(self, arc: tuple[int, int]) -> bool:
        self[arc] = found = self.automaton.allows(*arc)
        return found

    def __reduce__(self):
        return _Arcs, (self.automaton,)


class Codec:
    """Encodes and decodes whole texts, remembering words it has seen."""

    def __init__(self, automaton: Automaton):
        self.automaton = automaton
        self.words = regex.compile(SPLIT)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, automaton.special)) + ")") if automaton.special else None
        self.seen = _Seen(automaton)

    def encode(self, text: str) -> bytes:
        """The text's token ids as little-endian unsigned 32-bit integers."""
        for table in (self.seen, self.automaton.arcs):
            if len(table) > REMEMBERED:
                table.clear()
        special = self.automaton.special
        parts = self.cut.split(text) if self.cut and any(s in text for s in special) else [text]
        found = []
        for part in parts:
            if part in special:
                found.append(special[part].to_bytes(4, "little"))
            else:
                found.extend(map(self.seen.__getitem__, self.words.findall(part)))
        return b"".join(found)

    def decode(self, ids: bytes) -> str:
        labels = self.automaton.labels
        return b"".join(map(labels.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())).decode(errors="replace")


class _Seen(dict):
    """Word to packed token ids, filled on demand."""

    def __init__(self, automaton: Automaton):
        super().__init__()
        self.automaton = automaton

    def __missing__(self, word: str) -> bytes:
        ids = b"".join([i.to_bytes(4, "little") for i in self.automaton.encode_word(word.encode())])
        self[word] = ids
        return ids


def load_automaton(path: str) -> Automaton:
    """Compile the merges of a byte-level tokenizer file (the JSON of the tokenizers library)."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in content["model"]["merges"]]
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    ordinary = {t: i for t, i in content["model"]["vocab"].items() if t not in special}
    return Automaton(ordinary, merges, special)


def encode_texts(documents: DataFrame, automaton: Automaton, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the column ``ids``: the text's tokens, packed as little-endian 32-bit integers.

    Whole texts are encoded.  A null text counts as an empty one and has no tokens.  Rows stay
    as they are; an existing column named ``ids`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(automaton)
    return _add_column(documents, text, ids, "binary", lambda: Codec(shared.value).encode, "")


def decode_ids(encoded: DataFrame, automaton: Automaton, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the column ``text``: what the packed token ids spell.  A null has no tokens."""
    shared = encoded.sparkSession.sparkContext.broadcast(automaton)
    return _add_column(encoded, ids, text, "string", lambda: Codec(shared.value).decode, b"")


def _add_column(table: DataFrame, source: str, name: str, kind: str, make, empty) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = make()
        for batch in batches:
            for piece in pieces(batch, source):
                made = [convert(empty if x is None else x) for x in piece.column(source).to_pylist()]
                columns = dict(zip(piece.schema.names, piece.columns))
                columns[name] = pa.array(made, pa.binary() if kind == "binary" else pa.string())
                yield pa.record_batch(columns)

    kept = table.drop(name) if name != source else table
    added = StructField(name, BinaryType() if kind == "binary" else StringType())
    return kept.mapInArrow(rows, StructType([*kept.schema.fields, added]))


def encoding_digests(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id, token count and SHA-256 of the token ids and of the text decoded from them."""
    automaton = load_automaton(tokenizer_path)
    encoded = encode_texts(documents.select("doc_id", "text"), automaton).drop("text")
    return decode_ids(encoded, automaton).select(
        "doc_id",
        F.expr("cast(octet_length(token_ids) div 4 as long)").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
