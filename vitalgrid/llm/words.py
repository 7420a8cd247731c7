"""Hashes of words and of runs of words, for many texts at once.

Words are runs of anything but ASCII white space. They are found and hashed on
the UTF-8 bytes of the texts, with whole arrays in place of a loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed at once; a longer text is hashed alone.
CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mixed(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread the bits of 64-bit values, differently for each seed."""
    values = values + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def chunks(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``CHUNK_BYTES`` together."""
    start, size = 0, 0
    for i, length in enumerate(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)):
        size += int(length)
        if size >= CHUNK_BYTES:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def hashed_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word of the texts in a row, and where each text's words
    start, with the number of all words at the end. A NULL text has none.

    ``lower`` treats A-Z like a-z."""
    blobs = [text.as_py() or b"" for text in texts.cast(pa.binary())]
    codes = np.frombuffer(b" ".join([*blobs, b""]), np.uint8)
    if lower:
        codes = _LOWER[codes]
    inside = ~_SPACE[codes]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    # A word's hash is a difference of prefix sums, shifted back to the start of the text.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(powers(_MULTIPLIER, len(codes)) * (codes + np.uint64(1)))])
    hashes = (sums[ends] - sums[starts]) * powers(_INVERSE, len(codes) + 1)[starts]
    offsets = np.concatenate([[0], np.cumsum([len(blob) + 1 for blob in blobs])])
    return mixed(hashes + (ends - starts).astype(np.uint64)), np.searchsorted(starts, offsets)


def hashed_runs(words: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """A hash of the ``length`` words from each position on, for those with so many after them."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(words) - length + 1, np.uint64)
    for i in range(length):
        total = total * np.uint64(0xD6E8FEB86659FD93 + 2 * seed) + words[i : i + len(total)]
    return mixed(total, seed)
