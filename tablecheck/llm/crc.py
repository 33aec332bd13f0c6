"""CRC-32 checksums of many short byte runs at once, and of runs joined together.

The checksum of two runs joined is that of the first, moved on by the length of the second,
combined by exclusive or with that of the second.  So the checksums of all word n-grams follow
from those of the words, without a look at the text again.
"""

from __future__ import annotations

import zlib

import numpy as np

_POLYNOMIAL = 0xEDB88320
#: Lengths up to this have a table of their own; words longer than this are few.
_SHORT = 64


def _byte_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(_POLYNOMIAL), table >> 1)
    return table


_BYTE = _byte_table()


def _moved(table: np.ndarray, base: np.ndarray | int, crc: np.ndarray) -> np.ndarray:
    """Apply a table of four times 256 entries, which begins at ``base``, to each checksum."""
    out = table[base + (crc & 0xFF)]
    for k in (1, 2, 3):
        out ^= table[base + 256 * k + ((crc >> np.uint32(8 * k)) & 0xFF)]
    return out


def _tables() -> tuple[np.ndarray, list[np.ndarray]]:
    """Tables for 0 to _SHORT-1 bytes, one after the other, and for _SHORT times 1, 2, 4 ... bytes."""
    now = (np.arange(256, dtype=np.uint32)[None, :] << (8 * np.arange(4, dtype=np.uint32))[:, None]).ravel()
    short = []
    for _ in range(_SHORT):
        short.append(now)
        now = _BYTE[now & 0xFF] ^ (now >> np.uint32(8))
    doubled = [now]
    for _ in range(31):
        doubled.append(_moved(doubled[-1], 0, doubled[-1]))
    return np.concatenate(short), doubled


_FEW, _DOUBLED = _tables()


def joined(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Checksums of runs joined in pairs; ``length`` is the number of bytes in the second."""
    out = _moved(_FEW, (length % _SHORT) * 1024, first)
    rest = length // _SHORT
    for k in range(int(rest.max(initial=0)).bit_length()):
        some = np.flatnonzero(rest >> k & 1)
        out[some] = _moved(_DOUBLED[k], 0, out[some])
    return out ^ second


def checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of each run ``data[starts[i]:ends[i]]``."""
    lengths = ends - starts
    out = np.full(len(starts), 0xFFFFFFFF, dtype=np.uint32)
    active = np.flatnonzero(lengths <= _SHORT)
    for k in range(_SHORT):
        active = active[lengths[active] > k]
        if not len(active):
            break
        crc = out[active]
        out[active] = _BYTE[(crc ^ data[starts[active] + k]) & 0xFF] ^ (crc >> np.uint32(8))
    out ^= np.uint32(0xFFFFFFFF)
    for i in np.flatnonzero(lengths > _SHORT).tolist():
        out[i] = zlib.crc32(data[starts[i] : ends[i]])
    return out
