"""Words of whole texts as 64-bit hashes, computed on Arrow buffers.

Text operators that need every word of a corpus (shingles, counts, sequences)
work on one number per word instead of Python strings. A word is a maximal run
of characters other than space, tab, line feed, vertical tab, form feed and
carriage return; A-Z are lower-cased first. Nulls count as empty texts.

The hash of a word is a polynomial over its bytes modulo 2^64 (so all words of
a buffer come from one running sum), followed by a mixing step.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerscore.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)

#: Texts are taken in slices of about this many bytes, which bounds memory.
SLICE_BYTES = 2_000_000
PIECE_BYTES = 1 << 17

_BASE = 0x9E3779B97F4A7C15

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[9:14] = 32
#: The same with ASCII punctuation and symbols as white space.
_LETTERS = _FOLD.copy()
for _byte in range(33, 127):
    if not chr(_byte).isalnum():
        _LETTERS[_byte] = 32

#: Powers of the base and of its inverse, filled on first use in each process.
_TABLES: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(n, PIECE_BYTES) + 1
    if size not in _TABLES:
        out = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            p = np.full(size, base, np.uint64)
            p[0] = 1
            out.append(np.multiply.accumulate(p))
        if size > PIECE_BYTES + 1:
            return out[0], out[1]
        _TABLES[size] = out[0], out[1]
    return _TABLES[size]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit numbers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of a run of texts. ``bounds[i]:bounds[i + 1]`` are the words of text i;
    ``start`` and ``end`` are byte positions in ``data``, the texts' joined bytes."""

    hashes: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    text_start: np.ndarray  # byte position of each text in data, and the end of the last
    #: For each length asked for, the hash of a word's first bytes; 0 for words that are not longer.
    prefixes: np.ndarray | None = None


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined UTF-8 bytes of a string array and each text's byte position."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold about ``most`` bytes; a longer text is alone."""
    sizes = np.cumsum(pc.binary_length(texts.fill_null("")).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        before = sizes[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(sizes, before + most, side="right")))
        yield at, to
        at = to


def words_of(texts: pa.Array, letters_only: bool = False, prefixes: tuple[int, ...] = ()) -> Words:
    """The words of every text, in order. With ``letters_only``, ASCII characters
    other than letters and digits separate words too."""
    data, text_start = raw_bytes(texts)
    n = len(data)
    if n == 0:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), np.zeros(len(texts) + 1, np.int64), none, none, data, text_start, np.zeros((len(prefixes), 0), np.uint64))
    folded = (_LETTERS if letters_only else _FOLD)[data]
    inside = folded != 32
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    firsts = text_start[:-1][np.diff(text_start) > 0]
    opens[firsts] = inside[firsts]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    lasts = text_start[1:][np.diff(text_start) > 0] - 1
    closes[lasts] = inside[lasts]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes, parts = np.empty(len(start), np.uint64), np.zeros((len(prefixes), len(start)), np.uint64)
    at = 0
    while at < len(start):
        lo = int(start[at])
        to = max(at + 1, int(np.searchsorted(end, lo + PIECE_BYTES, side="right")))
        hi = int(end[to - 1])
        size = hi - lo
        power, inverse = _powers(size)
        total = np.zeros(size + 1, np.uint64)
        np.cumsum((folded[lo:hi].astype(np.uint64) + np.uint64(1)) * power[:size], out=total[1:])
        s, e = start[at:to] - lo, end[at:to] - lo
        hashes[at:to] = (total[e] - total[s]) * inverse[s]
        for k, length in enumerate(prefixes):
            longer = np.flatnonzero(e - s > length)
            opening = (total[s[longer] + length] - total[s[longer]]) * inverse[s[longer]]
            parts[k, at + longer] = mix(opening + np.uint64(length))
        at = to
    hashes = mix(hashes ^ ((end - start).astype(np.uint64) << np.uint64(56)))
    return Words(hashes, np.searchsorted(start, text_start), start, end, data, text_start, parts)
