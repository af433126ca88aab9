"""Vectorised 64-bit hashes of words and word shingles over Arrow text columns.

Words are runs of characters other than space and the control characters tab
to carriage return; A-Z count as a-z. All hashes depend on the bytes alone, so
every task and every run gives the same values.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
CHUNK_BYTES = 4 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def constants(n: int, seed: int) -> np.ndarray:
    step = np.uint64(0x9E3779B97F4A7C15)
    return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 20)) * step)


SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
BASE = np.uint64(0xD6E8FEB86659FD93)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
FOLDED = constants(256, 1)
FOLDED[65:91] = FOLDED[97:123]
FOLDED[SPACE] = 0
# Terms for search hold digits, letters and everything beyond ASCII; all other characters part them.
TERMS = FOLDED.copy()
TERMS[[b for b in range(128) if not chr(b).isalnum()]] = 0
PLACES = constants(SHINGLE_WORDS, 2) | np.uint64(1)
SHORT = constants(SHINGLE_WORDS, 3)


class _Powers:
    """Powers of a 64-bit odd number, kept for the next chunk of text."""

    def __init__(self, base: np.uint64):
        self.base, self.kept = base, np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.kept) < n:
            self.kept = np.full(n, self.base, np.uint64)
            self.kept[0] = 1
            np.multiply.accumulate(self.kept, out=self.kept)
        return self.kept[:n]


POWERS, INVERSE_POWERS = _Powers(BASE), _Powers(BASE_INVERSE)


def releasing(step: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``step`` over the batches of a task, after which its process holds no more memory than it needs while it waits for the next task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from step(batches)
        release_memory()

    return run


def release_memory() -> None:
    """Give unused memory back to the system, which allocators otherwise keep for later."""
    for powers in (POWERS, INVERSE_POWERS):
        powers.kept = powers.kept[:1].copy()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column end to end, and where each text starts; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of whole texts, each of about ``limit`` bytes or one longer text."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(offsets) - 1)
        yield first, last
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray = FOLDED) -> tuple[np.ndarray, np.ndarray]:
    """Every word's hash in order, and the index of each text's first word (with the end).

    ``letters`` gives each byte's part in the hash, 0 for bytes that part words.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = (letters != 0)[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    firsts = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), firsts
    values = letters[data]
    values *= POWERS.upto(len(data))
    return mix(np.add.reduceat(values, starts) * INVERSE_POWERS.upto(len(data))[starts]), firsts


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes.

    A shingle is five words in a row; a text of one to four words has one
    shingle, its whole word sequence, and a text without words has none.
    """
    data, offsets = text_bytes(texts)
    for first, last in chunks(offsets):
        near = offsets[first:last + 1]
        words, firsts = word_hashes(data[near[0]:near[-1]], near - near[0])
        n = max(0, len(words) - SHINGLE_WORDS + 1)
        rolled = np.zeros(n, np.uint64)
        for k in range(SHINGLE_WORDS):
            rolled += words[k:k + n] * PLACES[k]
        rolled = mix(rolled)
        for a, b in zip(firsts[:-1], firsts[1:]):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(rolled[a:b - SHINGLE_WORDS + 1])
            elif b > a:
                yield mix((words[a:b] * PLACES[:b - a]).sum(keepdims=True) + SHORT[b - a])
            else:
                yield np.zeros(0, np.uint64)
