"""Verbatim byte strings that an earlier document holds already, found with suffix arrays.

A window is ``LENGTH`` bytes. Its anchor is the run of ``ANCHOR`` bytes in it with the lowest
hash, so equal windows have equal anchors wherever they stand; consecutive windows with one
anchor form a stretch. Only stretches whose anchor occurs in several documents can hold a
repeated window. Each different one of those is a short text of its own in a collection dealt
by anchor, and every collection gets a suffix order:

The order is built column by column, from the texts' ends. A round puts one more symbol in
front of every text's suffix, finds the new suffixes' places by counting that symbol in the
Burrows-Wheeler transform so far, and inserts their symbols and common prefixes there. Each
round reads the transform and the prefixes once, from front to end, and writes them anew.
Suffixes that share ``LENGTH`` bytes then stand together, and the first document that holds
them is the least one among them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdock.functions.shipping import ship
from snapdock.llm.text_arrays import Block, blocks, mix, power_tables, window_hashes
from snapdock.session import fresh_subdir, materialize, remove_written

LENGTH = 50
ANCHOR = 20
#: Bytes in one collection, and in one symbol of it at most.
COLLECTION_BYTES = 50_000
SYMBOL_BYTES = 10
#: Different stretches of an anchor from which on their windows are dealt one by one.
WIDE = 2000
#: Documents that tell the most common anchors, and the share of them that makes one common.
SAMPLE_DOCS = 5_000
COMMON = 1 / 500
_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_NO_ID = (1 << 63) - 1
#: The columns that name a text.
_TEXT = ["document", "copy"]


class Stretches(NamedTuple):
    """First byte (in the block), number of windows, anchor and content hash of each stretch."""
    first: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest of each ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def stretches(block: Block, length: int) -> Stretches:
    """All stretches of a block's texts; no window spans two texts."""
    size = min(ANCHOR, length)
    codes = _CODES[block.data]
    lowest = _least(window_hashes(codes, size), length - size + 1) if len(codes) >= length else codes[:0]
    n = len(lowest)
    # Windows that begin less than a window before a text's end would run into the next text.
    step = np.zeros(n + 1, np.int32)
    np.add.at(step, np.clip(block.offsets[1:-1] - length + 1, 0, n), 1)
    np.add.at(step, np.clip(block.offsets[1:-1], 0, n), -1)
    # A text shorter than a window is in the way once for each text that it borders.
    inside = np.cumsum(step[:n]) == 0
    new = inside.copy()
    new[1:] &= (lowest[1:] != lowest[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new)
    stops = np.append(np.flatnonzero(new | ~inside), n)
    windows = stops[np.searchsorted(stops, first, side="right")] - first
    # Where a short string repeats itself, one anchor goes on and on; such stretches are cut.
    most = length - size + 1
    parts = -(-windows // most)
    skipped = (np.arange(int(parts.sum())) - np.repeat(np.cumsum(parts) - parts, parts)) * most
    first, windows = np.repeat(first, parts) + skipped, np.minimum(np.repeat(windows, parts) - skipped, most)
    up, down = power_tables(len(codes) + 1)
    sums = np.append(np.uint64(0), np.cumsum(codes * up[:len(codes)]))
    content = mix((sums[first + windows + length - 1] - sums[first]) * down[first])
    return Stretches(first, windows, lowest[first], content)


# ---------------------------------------------------------------------- suffix order

def _symbols(data: np.ndarray, length: int) -> tuple[np.ndarray, int]:
    """The symbol that starts at each byte, and its size, a divisor of ``length``."""
    size = max(n for n in range(1, SYMBOL_BYTES + 1) if length % n == 0)
    half = (size + 1) // 2
    padded = np.append(data, np.zeros(size, np.uint8)).astype(np.uint64)
    count = len(data) + size - half
    packed = sum(padded[k:count + k] << np.uint64(8 * k) for k in range(half))
    known, code = np.unique(packed, return_inverse=True)
    if size > half:
        known, code = np.unique(code[:len(data)] * len(known) + code[size - half:], return_inverse=True)
    return code.astype(np.uint16 if len(known) < 1 << 16 else np.int64), size


def _lowest_between(values: np.ndarray):
    """A function for the lowest of ``values`` from one place to another, both included."""
    table = np.empty((len(values).bit_length(), len(values)), np.uint8)
    table[0] = values
    for k in range(1, len(table)):
        width = 1 << (k - 1)
        table[k] = table[k - 1]
        np.minimum(table[k - 1, :-width], table[k - 1, width:], out=table[k, :-width])

    def lowest(first: np.ndarray, last: np.ndarray) -> np.ndarray:
        level = np.frexp((last - first + 1).astype(np.float64))[1] - 1
        return np.minimum(table[level, first], table[level, last + 1 - (1 << level)])

    return lowest


def least_documents(data: np.ndarray, first: np.ndarray, document: np.ndarray, length: int) -> np.ndarray:
    """For each byte of the texts ``first[i]:first[i + 1]`` of ``data``: the least document of
    all texts that hold the ``length`` bytes from there on. Undefined nearer to a text's end.

    A symbol is a few bytes. Each text enters once for every way to cut it into symbols from
    its end, so there is a suffix for every byte, and rounds are few.
    """
    out = np.zeros(len(data), np.int64)
    if not len(data):
        return out
    code, size = _symbols(data, length)
    whole = code.dtype.type(np.iinfo(code.dtype).max)  # stands before a whole text
    begin = np.repeat(first[:-1], size)
    end = np.repeat(first[1:], size) - np.tile(np.arange(size), len(first) - 1)
    texts = len(end)

    def ahead(who: np.ndarray, depth: int) -> np.ndarray:
        at = end[who] - (depth + 1) * size
        return np.where(at >= begin[who], code[at], whole)

    # The empty suffixes, one a text, come first and keep that place.
    owner, depth = np.arange(texts, dtype=np.int32), np.zeros(texts, np.int32)
    bwt, common = ahead(owner, 0), np.zeros(texts, np.uint8)
    newest = np.arange(texts)
    for column in range(1, int((end - begin).max()) // size + 1):
        newest = newest[bwt[newest] != whole]
        # Where each symbol of the transform leads, and which equal ones stand next to it.
        order = np.argsort(bwt, kind="stable")
        lead = np.empty(len(order), np.int64)
        lead[order] = np.arange(len(order))
        at = lead[newest]
        near = np.stack([order[np.maximum(at - 1, 0)], order[np.minimum(at + 1, len(order) - 1)]])
        symbol = bwt[newest]
        alike = (bwt[near] == symbol) & np.stack([at > 0, at < len(order) - 1])
        lowest, shared = _lowest_between(common), []
        for low, high, some in ((near[0], newest, alike[0]), (newest, near[1], alike[1])):
            value = np.zeros(len(newest), np.uint8)
            value[some] = np.minimum(lowest(low[some] + 1, high[some]), 254) + 1
            shared.append(value)
        # Make room for the new suffixes and put each in its place.
        place = texts + at
        total = len(bwt) + len(newest)
        old = np.ones(total, bool)
        old[place] = False
        who = owner[newest]
        grown = []
        for values, fresh in ((bwt, ahead(who, column)), (common, shared[0]), (owner, who), (depth, column)):
            wider = np.empty(total, values.dtype)
            wider[old] = values
            wider[place] = fresh
            grown.append(wider)
        bwt, common, owner, depth = grown
        after = alike[1]
        common[place[after] + 1] = shared[1][after]
        newest = place
    long = np.flatnonzero(depth >= length // size)
    if len(long):
        group = np.append(True, common[long[1:]] < length // size)
        least = np.minimum.reduceat(document[owner[long] // size], np.flatnonzero(group))
        out[end[owner[long]] - depth[long] * size] = least[np.cumsum(group) - 1]
    return out


# ------------------------------------------------------------------------ DataFrames

def _find(texts: DataFrame, length: int, common: np.ndarray) -> DataFrame:
    """All stretches. ``deal`` is their anchor; those of ``common`` ones are spread by their text.

    ``place`` is the first byte in the text times 256, plus the number of windows. This is the
    largest table that is shuffled; few columns, and zeros last, compress best.
    """
    shared = texts.sparkSession.sparkContext.broadcast(np.sort(common))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            documents, copies = batch["document"].to_numpy(), batch["copy"].to_numpy()
            spread = mix((documents ^ copies).view(np.uint64)).view(np.int64)
            for block in blocks(batch["text"]):
                found = stretches(block, length)
                text = np.searchsorted(block.offsets, found.first, side="right") - 1
                anchor = found.anchor.view(np.int64)
                row = block.row + text
                often = np.isin(anchor, shared.value)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.where(often, spread[row], anchor)), pa.array(found.content.view(np.int64)),
                     pa.array((found.first - block.offsets[text]).astype(np.int64) * 256 + found.windows),
                     pa.array(documents[row]), pa.array(copies[row]), pa.array(anchor, mask=~often)],
                    ["deal", "content", "place", "document", "copy", "common"])

    return texts.mapInArrow(find, "deal long, content long, place long, document long, copy long, common long")


def _common_anchors(texts: DataFrame, length: int) -> np.ndarray:
    """Anchors that a good share of a sample of documents holds; there are few of them."""
    share = min(1.0, SAMPLE_DOCS / max(texts.count(), 1))
    drawn = texts.where(F.shiftrightunsigned(F.xxhash64("document", "copy", F.lit(5)), 11) < int(share * (1 << 53)))
    held = _find(drawn, length, np.zeros(0, np.int64)).groupBy("deal").agg(F.count("*").alias("n"))
    least = max(20, int(SAMPLE_DOCS * COMMON))
    return held.where(F.col("n") >= least).select("deal").toArrow()["deal"].to_numpy()


def _in_several(found: DataFrame) -> DataFrame:
    """Stretches whose anchor occurs in more than one document; others cannot repeat."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come by anchor. Those of the last one wait for more while one document holds it.
        held, last, known = None, None, False
        for batch in batches:
            table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
            deal, document = table["deal"].to_numpy(), table["document"].to_numpy()
            begin = np.flatnonzero(np.append(True, deal[1:] != deal[:-1]))
            several = np.minimum.reduceat(document, begin) < np.maximum.reduceat(document, begin)
            several |= table["common"].is_valid().to_numpy()[begin]
            several[0] |= last == deal[0] and known
            yes = np.repeat(several, np.diff(np.append(begin, len(deal))))
            last, known = deal[-1], bool(several[-1])
            open_rows = len(deal) if known else int(begin[-1])
            held = None if known else table.slice(open_rows).to_batches()[0]
            kept = table.slice(0, open_rows).filter(pa.array(yes[:open_rows]))
            place = kept["place"]
            yield from pa.table({
                "anchor": pc.coalesce(kept["common"], kept["deal"]), "content": kept["content"],
                "document": kept["document"], "copy": kept["copy"], "first": pc.shift_right(place, 8).cast(pa.int32()),
                "windows": pc.bit_wise_and(place, 255).cast(pa.int16())}).to_batches()

    return found.repartition("deal").sortWithinPartitions("deal", "common").mapInArrow(
        keep, "anchor long, content long, document long, copy long, first int, windows short")


def _cut_out(chosen: DataFrame) -> DataFrame:
    """The bytes of the chosen stretches."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = pa.table(pc.list_flatten(batch["wanted"]).flatten(), ["first", "size", "anchor", "content"])
            owner = pc.list_parent_indices(batch["wanted"]).to_numpy()
            wanted = wanted.append_column("document", batch["document"].take(pa.array(owner)))
            for block in blocks(batch["text"]):
                own = slice(*np.searchsorted(owner, [block.row, block.row + len(block.offsets) - 1]))
                mine = wanted.slice(own.start, own.stop - own.start)
                size = mine["size"].to_numpy().astype(np.int64)
                ends = np.cumsum(size)
                at = np.arange(int(size.sum())) + np.repeat(
                    block.offsets[owner[own] - block.row] + mine["first"].to_numpy() - ends + size, size)
                data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(size), [
                    None, pa.py_buffer(np.append(0, ends).astype(np.int64)), pa.py_buffer(block.data[at])])
                yield from mine.select(["anchor", "content", "document"]).append_column(
                    "data", data.cast(pa.binary())).combine_chunks().to_batches()

    return chosen.mapInArrow(cut, "anchor long, content long, document long, data binary")


def _order(pieces: DataFrame, length: int) -> DataFrame:
    """Runs of windows of each piece with the least document that holds them."""
    kind = "anchor long, content long, least long, start int, windows int"

    def solve(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts).combine_chunks()
        data = table["data"].combine_chunks().cast(pa.large_binary())
        size = pc.binary_length(data).to_numpy()
        first = np.append(0, np.cumsum(size))
        joined = np.frombuffer(b"".join(data.to_pylist()), np.uint8)
        least = least_documents(joined, first, table["document"].to_numpy(), length)
        owner = np.repeat(np.arange(len(size)), size)
        at = np.arange(len(joined)) - first[owner]
        some = np.flatnonzero(at <= size[owner] - length)
        new = np.flatnonzero(np.append(True, (least[some[1:]] != least[some[:-1]]) | (at[some[1:]] == 0)))
        run = some[new]
        who = pa.array(owner[run])
        return pa.RecordBatch.from_arrays(
            [table["anchor"].combine_chunks().take(who), table["content"].combine_chunks().take(who), pa.array(least[run]),
             pa.array(at[run].astype(np.int32)), pa.array(np.diff(np.append(new, len(some))).astype(np.int32))],
            ["anchor", "content", "least", "start", "windows"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None
        for batch in batches:
            anchor = batch["anchor"].to_numpy()
            ends = np.cumsum(pc.binary_length(batch["data"]).to_numpy())
            begin = 0
            # A collection ends where an anchor does, so equal windows never part.
            for cut in np.flatnonzero(np.append(last is not None and last != anchor[0], anchor[1:] != anchor[:-1])):
                if size + (ends[cut - 1] if cut else 0) - (ends[begin - 1] if begin else 0) >= COLLECTION_BYTES:
                    yield solve([*held, batch.slice(begin, cut - begin)])
                    held, size, begin = [], 0, int(cut)
            held.append(batch.slice(begin))
            size, last = size + int(ends[-1] - (ends[begin - 1] if begin else 0)), anchor[-1]
        if held:
            yield solve(held)

    return pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(search, kind)


def _stripper(length: int):
    """A function from texts and runs of windows to what is left without them."""

    @F.arrow_udf("struct<n_bytes: long, n_removed: long, n_spans: long, kept: binary>")
    def strip(texts: pa.Array, runs: pa.Array) -> pa.Array:
        owner = pc.list_parent_indices(runs).to_numpy()
        first, windows = (x.to_numpy().astype(np.int64) for x in pc.list_flatten(runs).flatten())
        out = []
        for block in blocks(texts):
            n = len(block.offsets) - 1
            own = slice(*np.searchsorted(owner, [block.row, block.row + n]))
            begin = block.offsets[owner[own] - block.row] + first[own]
            step = np.zeros(len(block.data) + 1, np.int32)
            np.add.at(step, begin, 1)
            np.add.at(step, begin + windows[own] + length - 1, -1)
            gone = np.cumsum(step[:-1]) > 0
            fresh = gone.copy()
            fresh[1:] &= ~gone[:-1]
            edges = block.offsets[:-1][np.diff(block.offsets) > 0]
            fresh[edges] = gone[edges]
            sums = [np.append(0, np.cumsum(x))[block.offsets] for x in (gone, fresh)]
            left = block.offsets - sums[0]
            kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), n, [
                None, pa.py_buffer(left.astype(np.int64)), pa.py_buffer(block.data[~gone])])
            out.append(pa.StructArray.from_arrays(
                [pa.array(np.diff(block.offsets)), pa.array(np.diff(sums[0])), pa.array(np.diff(sums[1])),
                 kept.cast(pa.binary())], ["n_bytes", "n_removed", "n_spans", "kept"]))
        return pa.concat_arrays(out)

    return strip


def _single_windows(pieces: DataFrame, length: int) -> DataFrame:
    """Each window of the pieces as ``data``, with its place ``at`` in its piece."""
    return pieces.select("anchor", "content", "document", "data", F.explode(F.sequence(
        F.lit(0), F.octet_length("data") - length)).alias("at")).withColumn(
        "data", F.substring("data", F.col("at") + 1, F.lit(length)))


def remove_later_copies(docs: DataFrame, text: str = "text", length: int = LENGTH) -> DataFrame:
    """Every row's text without the byte strings that a document with a smaller id also holds.

    ``docs`` needs an integer ``doc_id``. A byte goes if one of the ``length``-byte strings over
    it also starts in such a document. Strings are judged on the texts as given and never span
    two. Returns doc_id, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and
    ``kept``, the other bytes; a cut may part a character. Null has no bytes. Rows with one id
    do not count against each other; rows without an id come after all others.
    """
    if not ANCHOR <= length <= 200:
        raise ValueError(f"length must be from {ANCHOR} to 200")
    ship(docs.sparkSession)
    document = F.coalesce("doc_id", F.lit(_NO_ID)).cast("long").alias("document")
    # Stretches name their text. Where ids are unique they do for that; else a hash of the text
    # tells rows with one id apart, and takes as much room again as the id.
    repeated = docs.groupBy(document).agg(F.count("*").alias("n")).where("n > 1")
    copy = F.lit(0).cast("long") if repeated.isEmpty() else F.xxhash64(text)
    whole = docs.select("doc_id", document, copy.alias("copy"), F.col(text).alias("text"))
    texts = whole.select(*_TEXT, "text")
    found = materialize(_in_several(_find(texts, length, _common_anchors(texts, length))), "byte_stretches")
    kinds = found.groupBy("anchor", "content").agg(F.min(F.struct(*_TEXT, "first", "windows")).alias("at"))
    wanted = kinds.groupBy("at.document", "at.copy").agg(F.collect_list(F.struct(
        "at.first", (F.col("at.windows") + length - 1).cast("int").alias("size"), "anchor", "content")).alias("wanted"))
    folder = fresh_subdir(docs.sparkSession, "materialized/byte_pieces")
    _cut_out(texts.join(wanted, _TEXT).select("document", "text", "wanted")).write.parquet(folder)
    pieces = docs.sparkSession.read.parquet(folder)
    wide = materialize(pieces.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") >= WIDE).select("anchor"),
                       "byte_wide")
    if wide.isEmpty():
        first = _order(pieces, length)
    else:
        # The edges of a popular passage: all different, with one anchor. Their windows are
        # dealt by what they hold, equal ones once, and the answers go back to all pieces.
        single = materialize(_single_windows(pieces.join(wide, "anchor"), length).withColumn("key", F.xxhash64("data")),
                             "byte_windows")
        once = single.groupBy("key", "data").agg(F.min("document").alias("document")).select(
            F.col("key").alias("anchor"), F.xxhash64("data", F.lit(1)).alias("content"), "document", "data")
        answers = _order(once, length).select(F.col("anchor").alias("key"), F.col("content").alias("same"), "least")
        spread = single.withColumn("same", F.xxhash64("data", F.lit(1))).join(answers, ["key", "same"]).select(
            "anchor", "content", "least", F.col("at").alias("start"), F.lit(1).alias("windows"))
        first = _order(pieces.join(wide, "anchor", "left_anti"), length).unionByName(spread)
    first = materialize(first, "byte_firsts")
    # The pieces are the largest table written here, and nothing reads them any more.
    remove_written(docs.sparkSession, folder)
    gone = found.select("anchor", "content", *_TEXT, "first").join(first, ["anchor", "content"]).where("least < document")
    runs = gone.groupBy(*_TEXT).agg(F.collect_set(F.struct((F.col("first") + F.col("start")).alias("first"), "windows"))
                                    .alias("runs"))
    none = F.array().cast("array<struct<first: int, windows: int>>")
    return whole.join(runs, _TEXT, "left").select("doc_id", _stripper(length)("text", F.coalesce("runs", none)).alias("s")).select(
        "doc_id", "s.n_bytes", "s.n_removed", "s.n_spans", "s.kept")
