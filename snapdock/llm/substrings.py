"""Verbatim passages that occur more than once in a corpus, found with FM-indexes.

A window is ``LENGTH`` consecutive words. Each window has an anchor, the run of ``ANCHOR``
words in it with the lowest hash, so equal windows have equal anchors wherever they stand.
Consecutive windows of a text with one anchor form a stretch.

Stretches whose anchor occurs once hold no repeated window. The others are dealt to shards
by their anchor, two of each kind of equal ones; the answer holds for all of that kind. Each shard builds an FM-index over its stretches (a wavelet
matrix of their Burrows-Wheeler transform) and streams them backwards through it: one step a
word gives how often the last ``LENGTH`` words occur. Only text that may repeat is ever
indexed, each shard searches its own stretches, and work grows with the corpus.

An anchor with very many different stretches, such as one at the edge of a popular passage,
would fill a shard. Its stretches are taken apart into windows, which are dealt by their own words,
again two of each kind. So a passage in any number of texts takes no more room in a task than
a rare one, and the index finds every repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdock.functions.shipping import ship
from snapdock.llm.text_arrays import (Words, blocks, join_words, mix, power_tables, text_of_word,
                                       window_hashes, words)
from snapdock.session import materialize

LENGTH = 35
ANCHOR = 8
#: Different stretches of an anchor from which on its windows are dealt one by one.
WIDE = 2000
#: Words in one FM-index.
INDEX_WORDS = 1 << 20
_PLACE_BITS = 28


def _least_places(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the lowest value (of its first bits, then the first) in each run of ``width``."""
    low = np.uint64((1 << _PLACE_BITS) - 1)
    best, size = (values & ~low) | np.arange(len(values), dtype=np.uint64), 1
    while 2 * size <= width:
        best = np.minimum(best[:-size], best[size:])
        size *= 2
    rest = width - size
    return ((np.minimum(best[:len(best) - rest], best[rest:]) if rest else best) & low).astype(np.int64)


def _content(found: Words, first: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    """A hash of the ``size`` words from each of ``first`` on."""
    up, down = power_tables(len(found.hashes))
    sums = np.append(np.uint64(0), np.cumsum(mix(found.hashes) * up))
    return mix((sums[first + size] - sums[first]) * down[first])


def stretches(found: Words, length: int) -> tuple[np.ndarray, ...]:
    """Text, first word, number of windows, anchor hash and content hash of each stretch."""
    none = np.zeros(0, np.int64)
    if len(found.hashes) < length:
        return none, none, none, none.view(np.uint64), none.view(np.uint64)
    size = min(ANCHOR, length)
    runs = window_hashes(found.hashes, size)
    place = _least_places(runs, length - size + 1)
    owner = text_of_word(found.first)
    whole = np.flatnonzero(owner[:len(place)] == owner[length - 1:])
    if not len(whole):
        return none, none, none, none.view(np.uint64), none.view(np.uint64)
    place = place[whole]
    new = np.append(True, (place[1:] != place[:-1]) | (owner[whole[1:]] != owner[whole[:-1]]))
    begin = np.flatnonzero(new)
    first, count = whole[begin], np.diff(np.append(begin, len(whole)))
    return owner[first], first, count, runs[place[begin]], _content(found, first, count + length - 1)


def single_windows(found: Words, length: int, anchors: np.ndarray) -> tuple[np.ndarray, ...]:
    """The columns of ``stretches`` for each window with one of the anchors, as its own anchor."""
    owner, first, count, anchor, content = stretches(found, length)
    chosen = np.isin(anchor, anchors)
    if not chosen.any():
        return tuple(x[:0] for x in (owner, first, count, anchor, content))
    owner, first, count = owner[chosen], first[chosen], count[chosen]
    at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(int(count.sum()))
    return (np.repeat(owner, count), at, np.ones_like(at), window_hashes(found.hashes, length)[at],
            _content(found, at, length))


def _dense(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts values, and each value's rank among distinct ones."""
    order = np.argsort(values, kind="stable")
    rank = np.empty(len(values), np.int64)
    rank[order] = np.cumsum(np.append(0, values[order][1:] != values[order][:-1]))
    return order, rank


class FmIndex:
    """Counts of word sequences in a text of dense symbols; 0 ends each of its pieces.

    The wavelet matrix keeps one bit vector for each bit of a symbol, with running counts
    of ones for every 64 bits. ``cut`` is the longest sequence that is counted.
    """

    def __init__(self, symbols: np.ndarray, cut: int):
        size = len(symbols)
        ends = symbols == 0
        # Ranks of suffixes by their first word, then by twice as many, until all differ.
        order, rank = _dense(symbols + np.where(ends, np.cumsum(ends), ends.sum()))
        span, depth = 1, {1: rank}
        while rank.max() < size - 1:
            after = np.zeros(size, np.int64)
            after[:-span] = rank[span:] + 1
            order, rank = _dense(rank * (size + 1) + after)
            span *= 2
            depth[span] = rank
        self.levels = []
        self.bits = max(int(symbols.max()).bit_length(), 1)
        column = symbols[order - 1]
        for level in reversed(range(self.bits)):
            ones = (column >> level & 1).astype(bool)
            packed = np.packbits(np.append(ones, np.zeros(64 - size % 64, bool)), bitorder="little").view(np.uint64)
            self.levels.append((packed, np.append(0, np.cumsum(np.bitwise_count(packed), dtype=np.int64)),
                                size - int(ones.sum())))
            column = np.concatenate([column[~ones], column[ones]])
        kinds = int(symbols.max()) + 1
        self.start = self._follow(np.arange(kinds), np.zeros(kinds, np.int64))
        self.before = np.append(0, np.cumsum(np.bincount(symbols, minlength=kinds)))[:-1]
        self._blocks(order, depth, cut - 1)

    def _blocks(self, order: np.ndarray, depth: dict[int, np.ndarray], length: int) -> None:
        """First and end of the range of suffixes that share their first ``length`` words."""
        size, new, done = len(order), np.zeros(len(order), bool), 0
        new[0] = True
        for span in sorted(depth, reverse=True):
            while span <= length - done:
                at = np.minimum(order + done, size - 1)
                value = np.where(order + done < size, depth[span][at], -1)
                new[1:] |= value[1:] != value[:-1]
                done += span
        begin = np.flatnonzero(new)
        which = np.cumsum(new) - 1
        self.low, self.high = begin[which], np.append(begin[1:], size)[which]

    def _follow(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where the wavelet matrix sends position ``at`` for ``symbol``."""
        for level, (packed, counts, zeros) in zip(reversed(range(self.bits)), self.levels):
            word = at >> 6
            below = packed[word] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
            ones = counts[word] + np.bitwise_count(below)
            at = np.where(symbol >> level & 1, zeros + ones, at - ones)
        return at

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes for sequences with one more symbol in front."""
        shift = self.before[symbol] - self.start[symbol]
        return self._follow(symbol, low) + shift, self._follow(symbol, high) + shift


def repeated_windows(hashes: np.ndarray, first: np.ndarray, length: int) -> np.ndarray:
    """For every word, whether the window that starts there occurs twice or more.

    Pieces ``first[i]:first[i + 1]`` of the words are searched at once, from their ends.
    """
    sizes = np.diff(first)
    _, symbol = _dense(hashes)
    ends = first[1:] + np.arange(len(sizes))
    text = np.insert(symbol + 1, first[1:], 0)
    index = FmIndex(text, length)
    out = np.zeros(len(hashes), bool)
    live = np.flatnonzero(sizes >= length)
    low, high = np.zeros(len(live), np.int64), np.full(len(live), len(text))
    for step in range(1, int(sizes.max(initial=0)) + 1):
        more = sizes[live] >= step
        live, low, high = live[more], low[more], high[more]
        if not len(live):
            break
        low, high = index.extend(text[ends[live] - step], low, high)
        if step >= length:
            out[first[live + 1] - step] = high - low > 1
            low, high = index.low[low], index.high[low]
    return out


def _find_stretches(texts: DataFrame, length: int, split: Broadcast | None = None) -> DataFrame:
    """All stretches of the texts, or the single windows of those whose anchor is in ``split``."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["row"].to_numpy()
            for block in blocks(batch["text"]):
                found = words(block)
                owner, first, count, anchor, content = (
                    single_windows(found, length, split.value) if split else stretches(found, length))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows[block.row + owner]), pa.array((first - found.first[owner]).astype(np.int32)),
                     pa.array(count.astype(np.int32)), pa.array(anchor.view(np.int64)),
                     pa.array(content.view(np.int64))], ["row", "first", "windows", "anchor", "content"])

    return texts.mapInArrow(find, "row long, first int, windows int, anchor long, content long")


def _cut_out(chosen: DataFrame) -> DataFrame:
    """The words of chosen stretches."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch["wanted"].to_pylist()
            for block in blocks(batch["text"]):
                found, out = words(block), []
                for i in range(len(found.first) - 1):
                    for w in wanted[block.row + i]:
                        at = found.first[i] + w["first"]
                        out.append((w["anchor"], w["content"], block.data[
                            found.starts[at]:found.ends[at + w["size"] - 1]].tobytes()))
                anchor, content, text = list(zip(*out)) or [()] * 3
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor, pa.int64()), pa.array(content, pa.int64()),
                     pa.array(text, pa.binary()).cast(pa.string())], ["anchor", "content", "words"])

    return chosen.mapInArrow(cut, "anchor long, content long, words string")


def _search(dealt: DataFrame, length: int) -> DataFrame:
    """Bit i of ``mask`` tells whether window i of a stretch occurs twice or more."""

    def index(parts: list[tuple[Words, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        hashes = np.concatenate([p[0].hashes for p in parts])
        first = np.append(0, np.cumsum(np.concatenate([np.diff(p[0].first) for p in parts])))
        anchor, content = (np.concatenate([p[i] for p in parts]) for i in (1, 2))
        hit = np.flatnonzero(repeated_windows(hashes, first, length))
        piece = np.searchsorted(first, hit, side="right") - 1
        mask = np.zeros(len(anchor), np.int64)
        np.bitwise_or.at(mask, piece, 1 << (hit - first[piece]))
        some = mask != 0
        return pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (anchor, content, mask)],
                                          ["anchor", "content", "mask"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None
        for batch in batches:
            anchors, contents = batch["anchor"].to_numpy(), batch["content"].to_numpy()
            for block in blocks(batch["words"]):
                found = words(block)
                own = slice(block.row, block.row + len(found.first) - 1)
                anchor = anchors[own]
                # An index ends where an anchor does, so equal windows never part.
                fresh = np.flatnonzero(np.append(last != anchor[0], anchor[1:] != anchor[:-1]))
                if held and size >= INDEX_WORDS and len(fresh):
                    cut = int(fresh[0])
                    before, after = _split(found, cut)
                    yield index([*held, (before, anchor[:cut], contents[own][:cut])])
                    held, size, found, own = [], 0, after, slice(own.start + cut, own.stop)
                held.append((found, anchors[own], contents[own]))
                size, last = size + len(found.hashes), anchor[-1]
        if held:
            yield index(held)

    return (dealt.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(search, "anchor long, content long, mask long"))


def _split(found: Words, texts: int) -> tuple[Words, Words]:
    at = found.first[texts]
    return (Words(found.hashes[:at], found.starts[:at], found.ends[:at], found.first[:texts + 1]),
            Words(found.hashes[at:], found.starts[at:], found.ends[at:], found.first[texts:] - at))


def _stripper(length: int):
    """A function from texts and their marks to what is left of the texts."""

    @F.arrow_udf("struct<n_words: long, n_removed: long, kept: string>")
    def strip(texts: pa.Array, marks: pa.Array) -> pa.Array:
        owner = pc.list_parent_indices(marks).to_numpy()
        first, mask = (x.to_numpy() for x in marks.flatten().flatten())
        out = []
        for block in blocks(texts):
            found, n = words(block), len(block.offsets) - 1
            own = slice(*np.searchsorted(owner, [block.row, block.row + n]))
            at, bits = found.first[owner[own] - block.row] + first[own], mask[own]
            gone = np.zeros(len(found.hashes) + length + 1, np.int64)
            for i in range(int(bits.max(initial=0)).bit_length()):
                start = at[(bits >> i & 1).astype(bool)] + i
                np.add.at(gone, start, 1)
                np.add.at(gone, start + length, -1)
            keep = np.cumsum(gone)[:len(found.hashes)] == 0
            total = np.diff(found.first)
            left = np.bincount(text_of_word(found.first)[keep], minlength=n)
            out.append(pa.StructArray.from_arrays(
                [pa.array(total), pa.array(total - left), join_words(block, found, keep)],
                ["n_words", "n_removed", "kept"]))
        return pa.concat_arrays(out)

    return strip


def _kinds(found: DataFrame) -> DataFrame:
    """Different stretches, how often each occurs, and two of its places (one if it has no other)."""
    at = F.struct("row", "first", "windows")
    return found.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min(at).alias("first_at"), F.max(at).alias("last_at"))


def remove_repeats(docs: DataFrame, text: str = "text", length: int = LENGTH) -> DataFrame:
    """Every row's text without the words of windows that start anywhere else as well.

    ``docs`` needs ``doc_id``. Returns doc_id, ``n_words``, ``n_removed`` and ``kept``, the
    other words joined by one space. Windows are judged on the texts as given, those of one
    text and of repeated rows against each other too. Texts with fewer words than a window
    stay whole; null has no words.
    """
    if not ANCHOR <= length <= ANCHOR + 54:
        raise ValueError(f"length must be from {ANCHOR} to {ANCHOR + 54}")
    ship(docs.sparkSession)
    whole = docs.select("doc_id", F.xxhash64("doc_id", text).alias("row"), F.col(text).alias("text"))
    texts = whole.select("row", "text")
    found = materialize(_find_stretches(texts, length), "stretches")
    # Written first, so that the joins below see plain tables and can split a hot anchor.
    often = materialize(found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "stretches")
    found = materialize(found.join(often, "anchor"), "stretches")
    kinds = materialize(_kinds(found), "stretches")
    wide = materialize(kinds.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") >= WIDE)
                       .select("anchor"), "stretches")
    split = wide.toArrow()["anchor"].to_numpy()
    if len(split):
        shared = docs.sparkSession.sparkContext.broadcast(split.view(np.uint64))
        single = materialize(_find_stretches(texts, length, shared), "stretches")
        kinds = kinds.join(wide, "anchor", "left_anti").unionByName(_kinds(single).where("copies > 1"))
        found = found.unionByName(single)
    wanted = kinds.select("anchor", "content", F.explode(F.array_distinct(F.array("first_at", "last_at"))).alias("at")).groupBy(
        "at.row").agg(F.collect_list(F.struct(
            "at.first", (F.col("at.windows") + length - 1).alias("size"), "anchor", "content")).alias("wanted"))
    masks = materialize(_search(_cut_out(texts.join(wanted, "row")), length).dropDuplicates(["anchor", "content"]), "stretches")
    marks = (found.join(masks, ["anchor", "content"]).groupBy("row")
             .agg(F.collect_set(F.struct("first", "mask")).alias("marks")))

    return whole.join(marks, "row", "left").select("doc_id", _stripper(length)("text", "marks").alias("s")).select(
        "doc_id", "s.n_words", "s.n_removed", "s.kept")
