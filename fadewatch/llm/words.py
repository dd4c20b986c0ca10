"""Word splitting and Rabin-Karp hashing of whole Arrow string columns with numpy.

A word is a run of bytes that are not space, tab, line feed, vertical tab, form feed or
carriage return. Texts are hashed in slices of about a megabyte, never cut inside a text,
so memory follows the longest text and not the batch. All hashes are 64 bits wide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\v\f\r"
SLICE_BYTES = 1 << 20
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95


@dataclass
class Words:
    """The words of consecutive texts: text i owns words first[i] up to first[i + 1]."""

    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits, one to one."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


@cache
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2 ** 64."""
    tables = []
    for b in (base, pow(base, -1, 1 << 64)):
        factors = np.full(size, b, np.uint64)
        factors[0] = 1
        tables.append(np.multiply.accumulate(factors))
    return tables[0], tables[1]


def _span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of each span of values, the same wherever the span stands."""
    up, down = _powers(base, 1 << max(16, int(len(values)).bit_length()))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return (total[end] - total[start]) * down[start]


@cache
def _byte_tables(lower: bool, letters_only: bool) -> tuple[np.ndarray, np.ndarray]:
    is_word = np.ones(256, bool)
    is_word[list(SPACES)] = False
    if letters_only:
        is_word[[b for b in range(128) if not chr(b).isalnum()]] = False
    codes = np.arange(256)
    if lower:
        codes[65:91] += 32
    return is_word, mix((codes + 1).astype(np.uint64) * np.uint64(0x2545F4914F6CDD1D))


def split_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False, letters_only: bool = False) -> Words:
    """Words of the texts that lie one after another in data, text i from offsets[i] to offsets[i + 1].

    lower: hash A-Z as a-z. letters_only: ASCII punctuation also separates words.
    """
    is_word, codes = _byte_tables(lower, letters_only)
    inside = is_word[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]  # words also stop where a text does
    starts[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    hashes = mix(_span_hashes(codes[data], start, end, _BYTE_BASE))
    return Words(start, end, hashes, np.searchsorted(start, offsets))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each span of bytes."""
    return mix(_span_hashes(_byte_tables(False, False)[1][data], start, end, _BYTE_BASE))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hash of every run of width consecutive words."""
    start = np.arange(max(0, len(hashes) - width + 1))
    return mix(_span_hashes(hashes, start, start + width, _WORD_BASE))


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut an Arrow string column into (first row, bytes, offsets) slices; a null counts as an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        stop = min(stop, len(column))
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def text_of_windows(first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For windows over the words of several texts: the text of each, and which lie in one text."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    count = max(0, len(owner) - width + 1)
    return owner[:count], owner[:count] == owner[width - 1 : width - 1 + count]
