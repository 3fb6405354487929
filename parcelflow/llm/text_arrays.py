"""Words of many texts at once, as numpy arrays over the UTF-8 bytes of an Arrow column.

Every word separator used by the operators is a single ASCII byte, so words
can be found on the bytes without decoding them. Hashes are polynomials over
64-bit values, evaluated for all segments together through one running sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_tables: dict[int, np.ndarray] = {}

WHITE_SPACE = [0x20, *range(0x09, 0x0E)]
#: True for bytes of words that are separated by ASCII white space.
SPACED_WORD = np.ones(256, bool)
SPACED_WORD[WHITE_SPACE] = False
#: True for bytes of words made of ASCII letters and digits and of all other characters beyond ASCII.
PLAIN_WORD = np.zeros(256, bool)
PLAIN_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
#: Lower-cases A-Z and leaves every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


class Texts(NamedTuple):
    """Some consecutive texts of a column: rows lo to hi, their bytes, and where each begins."""

    lo: int
    hi: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte ranges of the words of some texts; text i has the words first[i] to first[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def chunks(column: pa.Array, limit: int = CHUNK_BYTES, rows: int = 10_000) -> Iterator[Texts]:
    """The texts of a string column in pieces of about ``limit`` bytes and at most ``rows`` texts.

    A longer text is a piece of its own.

    NULL counts as an empty text.
    """
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    values = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, "right")) - 1)
        hi = min(hi, lo + rows)
        yield Texts(lo, hi, values[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
        lo = hi


def find_words(texts: Texts, word_bytes: np.ndarray) -> Words:
    """The longest runs of ``word_bytes`` within each text."""
    inside = word_bytes[texts.data]
    n = len(inside)
    begins = np.zeros(n + 1, bool)
    begins[texts.offsets] = True
    after_gap = np.ones(n + 1, bool)
    after_gap[1:] = ~inside
    starts = np.flatnonzero(inside & (after_gap | begins)[:n])
    before_gap = np.ones(n, bool)
    before_gap[:-1] = ~inside[1:]
    ends = np.flatnonzero(inside & (before_gap | begins[1:])) + 1
    return Words(starts, ends, np.searchsorted(starts, texts.offsets))


def _powers(base: int, n: int) -> np.ndarray:
    table = _tables.get(base)
    if table is None or len(table) < n:
        size = max(n, CHUNK_BYTES + 1)
        table = np.full(size, base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if size <= 8 * CHUNK_BYTES:
            _tables[base] = table
    return table


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def segment_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of values[start:end] for each segment; equal contents hash alike wherever they stand."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_MULTIPLIER, len(values))[:len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _powers(_INVERSE, len(values) + 1)[starts])


def word_hashes(texts: Texts, words: Words, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word's bytes, with A-Z lower-cased on request."""
    data = LOWER[texts.data] if lower else texts.data
    return segment_hashes(_BYTE_VALUES[data], words.starts, words.ends)


def spaced(texts: Texts, words: Words, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the kept words, each followed by one space, and the end of each word with its space."""
    size = (words.ends - words.starts + 1)[keep]
    ends = np.cumsum(size)
    take = np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(words.starts[keep] - (ends - size), size)
    data = np.append(texts.data, np.uint8(0x20))[take]
    data[ends - 1] = 0x20
    return data, ends


def run_starts(first: np.ndarray, length: int) -> np.ndarray:
    """Index of every word with which a run of ``length`` words of one text begins."""
    n = int(first[-1])
    room = np.repeat(first[1:], np.diff(first)) - np.arange(n)
    return np.flatnonzero(room >= length)


def run_hashes(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` words from each start."""
    return segment_hashes(hashes, starts, starts + length)


def lowest_in_window(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Index of the first smallest of values[start:start + width] for each start."""
    best, where = values[starts], starts.copy()
    for step in range(1, width):
        other = values[starts + step]
        less = other < best
        best = np.where(less, other, best)
        where[less] = starts[less] + step
    return where


def covered(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of n places lie in any of the ranges start to end."""
    depth = np.bincount(starts, minlength=n + 1)[:n + 1] - np.bincount(ends, minlength=n + 1)[:n + 1]
    return np.cumsum(depth)[:n] > 0


def changes(*keys: np.ndarray) -> np.ndarray:
    """True for the first row and wherever any of the keys differs from the row before."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = False
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return new


def word_ranges(first: np.ndarray, flags: np.ndarray) -> pa.Array:
    """The runs of flagged words of each text, as positions counted from its first word."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    edge = np.flatnonzero(changes(text, flags))
    begin, end = edge, np.append(edge[1:], len(flags))
    begin, end = begin[flags[begin]], end[flags[begin]]
    base = first[text[begin]]
    spans = pa.StructArray.from_arrays([pa.array(begin - base), pa.array(end - base)], ["first_word", "end_word"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(begin, first).astype(np.int32)), spans)


def prefix_hashes(texts: Texts, words: Words, lengths: tuple[int, ...]) -> Iterator[np.ndarray]:
    """For each length, a hash of that many first bytes of every word, or of the whole word if it is shorter."""
    values = _BYTE_VALUES[texts.data]
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_MULTIPLIER, len(values))[:len(values)], out=sums[1:])
    back = _powers(_INVERSE, len(values) + 1)[words.starts]
    for length in lengths:
        ends = np.minimum(words.starts + length, words.ends)
        # The length is part of the hash, so a beginning differs from a word that is as long.
        yield mixed((sums[ends] - sums[words.starts]) * back + np.uint64(length))
