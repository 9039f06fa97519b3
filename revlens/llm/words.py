"""Words of whole Arrow batches as 64-bit hashes, computed on the batch's byte buffer without a loop over rows.

A word is a longest run of bytes other than space and the controls \\t \\n \\v \\f \\r; A-Z count as a-z. Its hash is
a polynomial over random odd byte values modulo 2**64, read off a running sum, then mixed.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_CELL = 1 << 16  # bytes hashed at a time, so that the running sums stay in the processor's cache
_POWERS = np.concatenate([[np.uint64(1)], np.cumprod(np.full(2 * _CELL, _BASE))])
_INVERSES = np.concatenate([[np.uint64(1)], np.cumprod(np.full(2 * _CELL, _INVERSE))])

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUE = (np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1))[LOWER]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all texts end to end, offsets of length rows + 1); a null text counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


@dataclass(frozen=True)
class Words:
    hashes: np.ndarray  #: one 64-bit hash a word, texts end to end
    offsets: np.ndarray  #: where each text's words begin in hashes, and the end
    starts: np.ndarray  #: first byte of each word
    ends: np.ndarray  #: byte after each word


def hash_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words of texts that lie end to end in data."""
    if not len(data):
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), *(np.zeros(0, np.int64),) * 2)
    word = ~IS_SPACE[data]
    begins, finishes = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    finishes[:-1] &= ~word[1:]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]  # a new text starts a new word
    begins[firsts] = word[firsts]
    finishes[firsts[1:] - 1] = word[firsts[1:] - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    hashes = np.empty(len(starts), np.uint64)
    cells = np.searchsorted(starts, np.arange(0, len(data) + _CELL, _CELL))
    huge = np.flatnonzero(ends - starts > _CELL)
    for cell, (a, b) in enumerate(zip(cells[:-1], cells[1:])):
        if a == b:
            continue
        low = cell * _CELL
        s, e = starts[a:b] - low, np.minimum(ends[a:b] - low, 2 * _CELL)
        sums = np.zeros(e[-1] + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[data[low:low + e[-1]]] * _POWERS[:e[-1]], out=sums[1:])
        hashes[a:b] = (sums[e] - sums[s]) * _INVERSES[s]
    for i in huge:
        digest = hashlib.blake2b(LOWER[data[starts[i]:ends[i]]].tobytes(), digest_size=8).digest()
        hashes[i] = np.frombuffer(digest, np.uint64)[0]
    return Words(mix(hashes), np.searchsorted(starts, offsets), starts, ends)


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of each text's runs of width words, offsets); a text of fewer words has one shingle of all its words."""
    h, counts = words.hashes, np.diff(words.offsets)
    made = np.where(counts >= width, counts - width + 1, (counts > 0).astype(np.int64))
    offsets = np.concatenate([[0], np.cumsum(made)])
    runs = np.zeros(len(h), np.uint64)
    for k in range(width):
        runs[:len(h) - k] = runs[:len(h) - k] * _BASE + h[k:]
    first = np.repeat(words.offsets[:-1] - offsets[:-1], made) + np.arange(offsets[-1])
    out = runs[first]
    for i in np.flatnonzero((counts > 0) & (counts < width)):
        value = np.uint64(counts[i])
        for x in h[words.offsets[i]:words.offsets[i + 1]]:
            value = np.uint64((int(value) * int(_BASE) + int(x)) & 0xFFFFFFFFFFFFFFFF)
        out[offsets[i]] = value
    return mix(out), offsets


def beginnings(data: np.ndarray, words: Words, lengths: range) -> list[np.ndarray]:
    """For each length in order, the hash of every word's first bytes; shorter words keep the hash of the whole word."""
    value, out = np.zeros(len(words.starts), np.uint64), []
    for k in range(lengths.stop - 1):
        at = words.starts + k
        there = at < words.ends
        value = value + np.where(there, _BYTE_VALUE[data[np.minimum(at, len(data) - 1)]] * _POWERS[k], np.uint64(0))
        if k + 1 in lengths:
            out.append(mix(value))
    return out
