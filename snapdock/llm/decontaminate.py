"""Benchmark passages found in training texts with suffix arrays.

Texts are cut into words (digits, a-z after lower-casing A-Z, and all characters beyond
ASCII). Every task builds suffix arrays over its texts, block by block, and binary-searches
every benchmark suffix in them, one word deeper at a time. Suffixes of a text that start
with no benchmark suffix's first words cannot match and are left out of the array.

Benchmark items travel to the tasks in parts of a fixed size; a larger benchmark takes
more passes over the texts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdock.functions.shipping import ship
from snapdock.llm.text_arrays import WordClass, blocks, text_of_word, window_hashes, words
from snapdock.session import materialize

WINDOW = 10
#: Benchmark text in one broadcast, which takes about five times as much memory.
PART_BYTES = 16 << 20
_PREFIX = 4
SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
# Separators are taken after lower-casing, so A-Z are word characters too.
LETTERS = WordClass(bytes(b for b in SEPARATORS if not 65 <= b <= 90), lower_ascii=True)


class Suffixes(NamedTuple):
    """Distinct benchmark windows in order: their place in ``words``, length, and items that hold them.

    Window i belongs to the entries ``first[i]:first[i + 1]`` of ``item`` and ``start``.
    """
    words: np.ndarray
    place: np.ndarray
    length: np.ndarray
    first: np.ndarray
    item: np.ndarray
    start: np.ndarray
    prefix: int
    prefixes: np.ndarray


def benchmark_suffixes(items: pa.Array, window: int = WINDOW) -> Suffixes:
    """Each item's windows; an item with fewer words than a window is one window."""
    hashes, first = [], [np.zeros(1, np.int64)]
    for block in blocks(items):
        found = words(block, LETTERS)
        hashes.append(found.hashes)
        first.append(found.first[1:] + first[-1][-1])
    hashes, first = np.concatenate([*hashes, np.zeros(window, np.uint64)]), np.concatenate(first)
    sizes = np.diff(first)
    starts = np.maximum(sizes - window + 1, np.minimum(sizes, 1))
    item = np.repeat(np.arange(len(sizes)), starts)
    start = np.arange(len(item)) - np.repeat(np.cumsum(starts) - starts, starts)
    length = np.minimum(sizes[item], window)
    place = first[item] + start
    table = hashes[place[:, None] + np.arange(window)]
    table[np.arange(window) >= length[:, None]] = 0
    order = np.lexsort((start, item, length, *table.T[::-1]))
    table, length, item, start = table[order], length[order], item[order], start[order]
    new = np.ones(len(table), bool)
    new[1:] = (table[1:] != table[:-1]).any(1) | (length[1:] != length[:-1])
    prefix = int(min(length.min(initial=window), _PREFIX))
    heads = window_hashes(table[new][:, :prefix].ravel(), prefix)[::prefix]
    small = lambda values: values.astype(np.int32)
    return Suffixes(hashes, small(place[order][new]), small(length[new]),
                    small(np.append(np.flatnonzero(new), len(item))), small(item), small(start), prefix, np.unique(heads))


def _among(values: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Positions of values that occur in ``chosen``, by a bit table and then exactly."""
    shift = np.uint64(64 - 20)
    table = np.zeros(1 << 20, bool)
    table[chosen >> shift] = True
    maybe = np.flatnonzero(table[values >> shift])
    at = np.searchsorted(chosen, values[maybe])
    return maybe[chosen[np.minimum(at, len(chosen) - 1)] == values[maybe]]


def suffix_array(hashes: np.ndarray, end: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes' words (0 past their text's end) to ``depth``, with the order of ``starts``."""
    at = starts[:, None] + np.arange(depth)
    table = np.append(hashes, np.zeros(depth, np.uint64))[at]
    table[at >= end[:, None]] = 0
    return table


def search(table: np.ndarray, wanted: Suffixes) -> tuple[np.ndarray, np.ndarray]:
    """Ranges of the sorted suffixes that start with each wanted window."""
    low = np.zeros(len(wanted.place), np.int64)
    high = np.full(len(wanted.place), len(table), np.int64)
    for depth in range(table.shape[1]):
        live = np.flatnonzero((low < high) & (wanted.length > depth))
        goal, column, ends = wanted.words[wanted.place[live] + depth], table[:, depth], []
        for right in (False, True):
            a, b = low[live], high[live]
            while (a < b).any():
                mid = (a + b) // 2
                value = column[np.minimum(mid, len(column) - 1)]
                up = (a < b) & ((value <= goal) if right else (value < goal))
                a, b = np.where(up, mid + 1, a), np.where(up | (a >= b), b, mid)
            ends.append(a)
        low[live], high[live] = ends
    return low, high


def _expand(first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges first:end, with the index of the range of each."""
    sizes = np.maximum(end - first, 0)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[owner]


def _block_matches(found, wanted: Suffixes):
    """Word ranges covered in each text, and each (text, item)'s longest match."""
    none = np.zeros(0, np.int64)
    owner = text_of_word(found.first)
    if not len(wanted.prefixes) or len(found.hashes) < wanted.prefix:
        return (none,) * 3, (none,) * 4
    starts = _among(window_hashes(found.hashes, wanted.prefix), wanted.prefixes)
    table = suffix_array(found.hashes, found.first[owner[starts] + 1], starts, int(wanted.length.max()))
    order = np.lexsort(table.T[::-1])
    low, high = search(table[order], wanted)
    window, rank = _expand(low, high)
    at = starts[order[rank]]
    # Covered words: ranges of hits, joined where they overlap or touch.
    by = np.argsort(at, kind="stable")
    text, first, end = owner[at[by]], at[by], at[by] + wanted.length[window[by]]
    if len(first):
        reach = np.maximum.accumulate(end)  # ends stay within their text
        new = np.append(True, (first[1:] > reach[:-1]) | (text[1:] != text[:-1]))
        ranges = text[new], first[new], np.maximum.reduceat(end, np.flatnonzero(new))
    else:
        ranges = (none,) * 3
    # A longest match is a longest run of hits along one diagonal of text and item.
    hit, entry = _expand(wanted.first[window], wanted.first[window + 1])
    item, start, at = wanted.item[entry], wanted.start[entry], at[hit]
    text, length = owner[at], wanted.length[window[hit]]
    by = np.lexsort((at, at - start, item, text))
    text, item, start, at, length = (x[by] for x in (text, item, start, at, length))
    if not len(at):
        return ranges, (none,) * 4
    new = np.append(True, (text[1:] != text[:-1]) | (item[1:] != item[:-1])
                    | (np.diff(at) != 1) | (np.diff(start) != 1))
    runs = np.flatnonzero(new)
    longest = np.diff(np.append(runs, len(at))) - 1 + length[runs]
    text, item, at = text[runs], item[runs], at[runs]
    by = np.lexsort((at, -longest, item, text))
    text, item, at, longest = (x[by] for x in (text, item, at, longest))
    best = np.append(True, (text[1:] != text[:-1]) | (item[1:] != item[:-1]))
    return ranges, (text[best], item[best], longest[best], at[best])


def match_texts(texts: pa.Array, wanted: Suffixes) -> pa.Array:
    """For each text its word count, covered word ranges, and longest match of each item."""
    counts, hit = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    spans, items = [], []
    for block in blocks(texts):
        found = words(block, LETTERS)
        counts[block.row:block.row + len(found.first) - 1] = np.diff(found.first)
        (text, first, end), (owner, item, longest, at) = _block_matches(found, wanted)
        np.add.at(hit, block.row + text, end - first)
        spans.append((block.row + text, first - found.first[text], end - found.first[text]))
        items.append((block.row + owner, item, longest, at - found.first[owner]))
    lists = []
    for parts, names in ((spans, ["first", "end"]), (items, ["item", "longest", "at"])):
        owner, *columns = (np.concatenate(x) for x in zip(*parts)) if parts else [np.zeros(0, int)] * (
            len(names) + 1)
        offsets = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
        values = pa.StructArray.from_arrays([pa.array(c.astype(np.int32)) for c in columns], names)
        lists.append(pa.ListArray.from_arrays(pa.array(offsets), values))
    return pa.StructArray.from_arrays([pa.array(counts), pa.array(hit), *lists],
                                      ["n_words", "n_hit", "hits", "items"])


def _searcher(shared: Broadcast):
    """A function from a text column to what its texts share with one part of a benchmark."""

    @F.arrow_udf("struct<n_words: long, n_hit: long, hits: array<struct<first: int, end: int>>, "
                 "matches: array<struct<id: string, longest: int, at: int>>>")
    def passages(texts: pa.Array) -> pa.Array:
        names, wanted = shared.value
        n_words, n_hit, hits, found = match_texts(texts, wanted).flatten()
        item, longest, at = found.values.flatten()
        named = pa.StructArray.from_arrays(
            [pa.array(names, pa.string()).take(item), longest, at], ["id", "longest", "at"])
        return pa.StructArray.from_arrays(
            [n_words, n_hit, hits, pa.ListArray.from_arrays(found.offsets, named)],
            ["n_words", "n_hit", "hits", "matches"])

    return passages


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                  window: int = WINDOW, part_bytes: int = PART_BYTES,
                  into: str = "passages") -> DataFrame:
    """``docs`` with a column ``into`` of what each text shares with the benchmark.

    ``benchmark`` has an id and a text column. The new column has ``n_words``, ``n_hit`` (words
    inside any occurrence of a benchmark window), and ``matches``: for each item with an
    occurring window its id as a string, the length of its longest verbatim match in words,
    and the word of the text where that match starts. Null texts have no words; items
    without words match nothing; items that share an id count once. An item without an id
    is searched like any other, and its matches have a null id.
    """
    spark = docs.sparkSession
    ship(spark)
    item_id, item_text = benchmark.columns
    items = benchmark.select(F.col(item_id).cast("string").alias("id"),
                             F.col(item_text).alias("text")).where("text IS NOT NULL")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, out = total // part_bytes + 1, docs
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).toArrow()
        shared = spark.sparkContext.broadcast(
            (rows["id"].to_pylist(), benchmark_suffixes(rows["text"].combine_chunks(), window)))
        out = out.withColumn(f"_{into}_{part}", _searcher(shared)(F.col(text)))
        if parts > 1:
            out = materialize(out, "passages")
    return _joined(out, parts, into)


def _joined(found: DataFrame, parts: int, into: str) -> DataFrame:
    """One column of passages from those of all parts of the benchmark."""
    names = [f"_{into}_{i}" for i in range(parts)]
    if parts == 1:
        return found.withColumnRenamed(names[0], into)
    hit = F.array_distinct(F.flatten(F.array(*(F.flatten(F.transform(
        f"{n}.hits", lambda r: F.sequence(r["first"], r["end"] - 1))) for n in names))))
    return found.withColumn(into, F.struct(
        F.col(f"{names[0]}.n_words").alias("n_words"), F.size(hit).cast("long").alias("n_hit"),
        F.flatten(F.array(*(F.col(f"{n}.matches") for n in names))).alias("matches"))).drop(*names)
