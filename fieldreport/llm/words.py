"""Words of whole text columns as 64-bit hashes, computed on Arrow buffers.

A word is a run of bytes other than blank, tab, newline, vertical tab, form feed and
carriage return. Those bytes never occur inside a longer UTF-8 character, so the words of a
text can be cut from its bytes without decoding it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text that are hashed at once; a longer text is hashed alone. Their arrays take some hundred times as much.
CHUNK_BYTES = 1 << 17

_BASE = 0x9E3779B97F4A7C13
_MASK = (1 << 64) - 1
_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
#: Codes of bytes: words are equal if they have the same bytes,
EXACT = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
#: if they do but for A-Z and a-z,
LOWERED = EXACT.copy()
LOWERED[65:91] = EXACT[97:123]
#: or but for these and the punctuation that closes a word.
LOOSE = LOWERED.copy()
LOOSE[[ord(c) for c in ".,;:!?\"')"]] = 0


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that any part of them can serve as a hash."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(base: int, count: int) -> np.ndarray:
    """base ** 0 .. base ** (count - 1), modulo 2 ** 64."""
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, count: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < count:
            count = max(count, CHUNK_BYTES + 1)
            cls.up, cls.down = powers(_BASE, count), powers(pow(_BASE, -1, 1 << 64), count)
        return cls.up, cls.down


@dataclass
class Words:
    """Words of consecutive texts.

    rows: index of the first text; bounds: words of text i are bounds[i] to bounds[i + 1];
    hashes, starts, ends: one entry per word, places as bytes into data; edges: where each text begins and ends there.
    """

    row: int
    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    edges: np.ndarray
    data: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def hashed_words(texts: pa.Array, codes: np.ndarray = EXACT) -> Iterator[Words]:
    """The words of every text, a few texts at a time; null texts have none.

    codes: EXACT, LOWERED or LOOSE, which words are equal.
    """
    texts = texts.cast(pa.large_binary()) if not pa.types.is_large_binary(texts.type) else texts
    if texts.null_count:
        texts = texts.fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        yield _hashed(first, offsets[first : last + 1], data, codes)
        first = last
    # Earlier batches are done with; the executor needs their memory.
    pa.default_memory_pool().release_unused()


def _hashed(row: int, offsets: np.ndarray, data: np.ndarray, codes: np.ndarray) -> Words:
    own = data[offsets[0] : offsets[-1]]
    places = offsets - offsets[0]
    inside = np.zeros(len(own) + 2, bool)
    np.logical_not(_SPACES[own], out=inside[1:-1])
    begins = inside[1:] & ~inside[:-1]
    stops = inside[:-1] & ~inside[1:]
    cuts = places[1:-1]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]  # texts that touch without a blank between
    begins[cuts] = stops[cuts] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    up, down = Powers.upto(len(own) + 1)
    sums = np.zeros(len(own) + 1, np.uint64)
    np.cumsum(codes[own] * up[: len(own)], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * down[starts])
    return Words(row, np.searchsorted(starts, places), hashes, starts, ends, places, own)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of width consecutive words, by its first word."""
    if len(hashes) < width:
        return np.zeros(0, np.uint64)
    up, down = Powers.upto(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[: len(hashes)], out=sums[1:])
    return mixed((sums[width:] - sums[:-width]) * down[: len(hashes) - width + 1])
