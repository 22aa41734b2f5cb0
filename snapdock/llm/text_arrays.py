"""Words of whole text columns as numpy arrays, straight from Arrow's UTF-8 buffers.

A column is walked in blocks of a few megabytes, so memory stays bounded whatever the
Arrow batch holds; a block always has at least one whole text. Words are maximal runs
of bytes of one class, which equals the same class of characters for classes that hold
all bytes from 0x80 on. Each word gets a 64-bit hash of its bytes that is the same in
every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = 0xD6E8FEB86659FD93


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others; one-to-one."""
    x = values ^ (values >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Block(NamedTuple):
    """Texts ``row`` to ``row + len(offsets) - 1`` of a column; offsets are into data."""
    row: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Hash, first byte and end byte of each word; text i has words first[i]:first[i+1]."""
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


class WordClass:
    """A set of word bytes, with an optional mapping (for example to lower case)."""

    def __init__(self, separators: bytes, lower_ascii: bool = False):
        self.is_word = np.ones(256, dtype=bool)
        self.is_word[np.frombuffer(separators, np.uint8)] = False
        mapped = np.arange(256, dtype=np.uint64)
        if lower_ascii:
            mapped[65:91] += np.uint64(32)
        self.codes = mix(mapped + np.uint64(_BASE)) | np.uint64(1)
        self.codes[~self.is_word] = 0


SPACED = WordClass(WHITE_SPACE)

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse, kept for the next block."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Walk a string column in blocks of about ``limit`` bytes; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), n)
        yield Block(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def words(block: Block, kind: WordClass = SPACED) -> Words:
    """All words of a block's texts; a word never spans two texts."""
    inside = kind.is_word[block.data]
    before = np.zeros(len(inside) + 1, bool)
    before[1:] = inside
    before[block.offsets] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    first = np.searchsorted(starts, block.offsets)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), starts, starts, first)
    after = np.zeros(len(inside) + 1, bool)
    after[:-1] = inside
    after[block.offsets] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    up, down = power_tables(len(inside))
    sums = np.add.reduceat(kind.codes[block.data] * up, starts)
    return Words(mix(sums * down[starts]), starts, ends, first)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of ``length`` consecutive words, by repeated doubling.

    Entry i covers words i to i + length - 1; runs across two texts are for the caller
    to leave out.
    """
    out, size, part, rest = None, 1, hashes, length
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    while rest:
        factor = np.uint64(pow(_STEP, size, 1 << 64))
        if rest & 1:
            out = part if out is None else part[:len(out) - size] + factor * out[size:]
        rest >>= 1
        if rest:
            part = part[:-size] + factor * part[size:]
            size *= 2
    return mix(out[:len(hashes) - length + 1])


def text_of_word(first: np.ndarray) -> np.ndarray:
    """The text index of each word."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def join_words(block: Block, found: Words, keep: np.ndarray) -> pa.Array:
    """Each text's kept words joined by one space."""
    words_at, owner = np.flatnonzero(keep), text_of_word(found.first)[keep]
    sizes = found.ends[words_at] - found.starts[words_at] + 1
    last = np.append(owner[1:] != owner[:-1], True)[:len(owner)]
    sizes = sizes - last
    begin = np.cumsum(sizes) - sizes
    at = np.repeat(found.starts[words_at] - begin, sizes) + np.arange(int(sizes.sum()))
    data = block.data[np.minimum(at, len(block.data) - 1)] if len(at) else np.zeros(0, np.uint8)
    data[(begin + sizes - 1)[~last]] = 0x20
    ends = np.bincount(owner, sizes, len(block.offsets) - 1).cumsum()
    offsets = np.append(0, ends).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)).cast(
        pa.string())
