"""Word boundaries and word hashes over the UTF-8 buffers of Arrow columns.

Splitting every text into Python strings costs far more than the work done on
the words.  The functions here find words and hash them with numpy directly on
the bytes of a whole block of texts.  Hashes are 64-bit, depend on the word's
bytes alone and are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in blocks of about this many bytes, which bounds memory.
BLOCK_BYTES = 4 << 20
_STEP = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUE = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64)


def _lower(code: int) -> int:
    return code + 32 if 65 <= code <= 90 else code


def _alphabet(keep) -> np.ndarray:
    """Byte table: 0 for separators, else the byte with A-Z in lower case.  A zero
    byte that is kept becomes the code of "A", which is free."""
    return np.array([(_lower(b) or 65) if keep(b) else 0 for b in range(256)], dtype=np.uint8)


#: Words of digits, ASCII letters and any character beyond ASCII.
ALPHANUMERIC = _alphabet(lambda b: b >= 128 or chr(b).isalnum())
#: Words of anything but ASCII white space.
NON_SPACE = _alphabet(lambda b: b != 32 and not 9 <= b <= 13)

_powers = np.ones(1, dtype=np.uint64)


def _power(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        grown = np.full(max(n, 4096), _BASE, dtype=np.uint64)
        grown[0] = 1
        _powers = np.cumprod(grown, dtype=np.uint64)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; null texts are empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8), offsets


def blocks(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of rows of about ``size`` bytes, at least one row each."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last
        first = last


def _word_starts(data: np.ndarray, offsets: np.ndarray, alphabet: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letters of a block of texts, 0 between words, and where words start."""
    base = int(offsets[0])
    codes = alphabet[data[base : int(offsets[-1])]]
    inside = codes != 0
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    firsts = offsets[:-1][np.diff(offsets) > 0] - base
    opens[firsts] = inside[firsts]
    return codes, np.flatnonzero(opens)


def word_endings(data: np.ndarray, offsets: np.ndarray, alphabet: np.ndarray) -> np.ndarray:
    """The last two bytes of every word in lower case, as one number."""
    codes, starts = _word_starts(data, offsets, alphabet)
    closes = codes != 0
    closes[:-1] &= codes[1:] == 0
    touching = starts[1:] - 1  # words that touch across two texts
    closes[touching] |= codes[touching] != 0
    ends = np.flatnonzero(closes)
    before = np.where(ends > starts, codes[ends - 1], 0)
    return codes[ends].astype(np.int64) * 256 + before


def word_hashes(data: np.ndarray, offsets: np.ndarray, alphabet: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text where its words begin
    (one entry more than texts)."""
    codes, starts = _word_starts(data, offsets, alphabet)
    inside = codes != 0
    counts = np.searchsorted(starts, offsets - offsets[0])
    out = np.empty(len(starts), dtype=np.uint64)
    a = 0
    while a < len(starts):
        b = max(a + 1, int(np.searchsorted(starts, starts[a] + _STEP)))
        end = int(starts[b]) if b < len(starts) else len(codes)
        own = starts[a:b] - starts[a]
        span = end - int(starts[a])
        place = np.arange(span) - np.repeat(own, np.diff(np.append(own, span)))
        values = np.where(inside[starts[a] : end], _BYTE_VALUE[codes[starts[a] : end]], np.uint64(0))
        out[a:b] = np.add.reduceat(values * _power(span)[place], own)
        a = b
    return mix(out), counts
