"""64-bit hashes of all words and word shingles of a column of texts, without a Python
step per word. Words are runs of bytes other than ASCII white space."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_ORDER = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins and the last one ends."""
    if pa.types.is_string(texts.type):
        kind = np.int32
    else:
        kind = np.int64
    offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def _hash_block(data: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Hashes of the words of a block; ``first`` marks the bytes that begin one."""
    letters = np.flatnonzero(~_SPACE[data])
    starts = np.flatnonzero(first[letters])
    sizes = np.diff(starts, append=len(letters))
    place = np.arange(len(letters)) - np.repeat(starts, sizes)
    powers = np.cumprod(np.full(int(sizes.max(initial=1)), _BASE))
    sums = np.add.reduceat((data[letters].astype(np.uint64) + np.uint64(1)) * powers[place], starts) if len(starts) else np.zeros(0, np.uint64)
    return mix(sums + sizes.astype(np.uint64))


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and the number of words in each text. ``lower`` takes A-Z as a-z."""
    data, borders = text_bytes(texts)
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    space = _SPACE[data]
    first = ~space
    first[1:] &= space[:-1]
    inner = borders[:-1][np.diff(borders) > 0]
    first[inner] = ~space[inner]
    counts = np.diff(np.concatenate([[0], np.cumsum(first)])[borders])
    found, at = [], 0
    begins = np.flatnonzero(first)
    while at < len(data):  # blocks end where a word begins
        later = np.searchsorted(begins, at + BLOCK_BYTES)
        end = int(begins[later]) if later < len(begins) else len(data)
        found.append(_hash_block(data[at:end], first[at:end]))
        at = end
    return np.concatenate(found) if found else np.zeros(0, np.uint64), counts


def shingle_hashes(words: np.ndarray, counts: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``size`` words of one text, and their number per text. A text
    with fewer words has one shingle, its whole sequence; a text without words has none."""
    starts = np.cumsum(counts) - counts
    sizes = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    firsts = np.repeat(starts, sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    ends = np.repeat(starts + counts, sizes)
    out = np.repeat(np.minimum(counts, size).astype(np.uint64), sizes)
    for k in range(size):
        inside = firsts + k < ends
        out[inside] += words[firsts[inside] + k] * (_ORDER[k % 5] + np.uint64(2 * (k // 5)))
    return mix(out), sizes
