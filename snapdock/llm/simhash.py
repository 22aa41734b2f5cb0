"""Near duplicates by SimHash fingerprints, compared bit-sliced.

A fingerprint has a 1 wherever more than half of a text's shingle hashes have one. Two
texts link when their fingerprints differ in at most ``radius`` bits.

Candidates: a fingerprint is cut into ``radius + 2`` pieces. Fingerprints within the
radius agree in at least two of them, so each fingerprint goes to one bucket for each
pair of pieces, and no link is lost. Within a bucket the fingerprints are stored as 64
vertical bit planes; one pass over the planes updates 64 distances at a time with
carry-save counters, and a word of 64 distances is abandoned once all exceed the radius.
Buckets report a spanning star for each linked group, not all its pairs. A large bucket is
cut into blocks, and each pair of its blocks is compared on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from snapdock.functions.shipping import ship
from snapdock.operators.components import connected_components
from snapdock.session import materialize

HASH_SEED = 42
#: Fingerprints of a bucket from which on it is cut into blocks of about this size.
BLOCK = 1 << 15
_PAIRS_AT_ONCE = 1 << 15
_VOTES_AT_ONCE = 1 << 15


def fingerprint_text(text: bytes, shingle: int) -> int:
    """The fingerprint of one UTF-8 text; 0 without words.

    Words are parted by ASCII white space and A-Z are lower-cased. A text of fewer words
    than a shingle has one shingle, all its words.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
                         np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _VOTES_AT_ONCE):
        part = hashes[i:i + _VOTES_AT_ONCE].view(np.uint8)
        ones += np.unpackbits(part, bitorder="little").reshape(-1, 64).sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def simhash(df: DataFrame, shingle: int = 3, text: str = "text") -> Column:
    """A column with the 64-bit fingerprint of a text, as a signed long; null counts as empty."""
    ship(df.sparkSession)

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint_text(x.as_buffer().to_pybytes() if x.is_valid else b"",
                                              shingle) for x in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return fingerprint(F.col(text))


def bit_planes(values: np.ndarray, word: np.ndarray, bit: np.ndarray, words: int) -> np.ndarray:
    """64 planes of ``words`` words; value i sits at bit[i] of word[i] in every plane."""
    planes = np.zeros((64, words), np.uint64)
    for k in range(64):
        ones = ((values >> np.uint64(k)) & np.uint64(1)) << bit.astype(np.uint64)
        np.bitwise_or.at(planes[k], word, ones)
    return planes


def close_words(planes: np.ndarray, used: np.ndarray, word: np.ndarray, query: np.ndarray,
                radius: int) -> tuple[np.ndarray, np.ndarray]:
    """For pairs of a plane word and a query value: which pairs have values within the
    radius, and a word that marks them.

    Counters of ``radius.bit_length()`` bit slices hold 64 distances each; ``far`` marks
    those that have passed the radius for good.
    """
    alive, depth = np.arange(len(word)), (radius + 1).bit_length()
    counts = np.zeros((depth, len(word)), np.uint64)
    far = ~used[word]
    for k in range(64):
        bit = (query >> np.uint64(k)) & np.uint64(1)
        carry = planes[k][word] ^ (np.uint64(0) - bit)
        for level in range(depth):
            counts[level], carry = counts[level] ^ carry, counts[level] & carry
        over = np.full(len(word), ~np.uint64(0))
        for level in range(depth):
            over &= counts[level] if (radius + 1) >> level & 1 else ~counts[level]
        far |= over
        if k % 4 == 3:
            live = ~far != 0
            if not live.all():
                alive, word, query, far = alive[live], word[live], query[live], far[live]
                counts = counts[:, live]
    return alive, ~far


def merge_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give the nodes of all groups that edges a-b join the smallest label among them."""
    while True:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        apart = low != high
        if not apart.any():
            return label
        a, b = a[apart], b[apart]
        np.minimum.at(label, high[apart], low[apart])
        while (label != (jumped := label[label])).any():
            label = jumped


def bucket_links(bucket: np.ndarray, values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges that join all values of one bucket linked within the radius; buckets are sorted.

    Work in a bucket of n values is n * n / 64 word steps, most of them abandoned early;
    memory is bounded by the pairs of a query and a word handled at once.
    """
    starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
    sizes = np.diff(np.append(starts, len(bucket)))
    several = np.repeat(sizes > 1, sizes)
    values, sizes = values[several], sizes[sizes > 1]
    if not len(sizes):
        return values, values
    spans = (sizes + 63) // 64
    first_word, group = np.cumsum(spans) - spans, np.repeat(np.arange(len(sizes)), sizes)
    within = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    word, bit = first_word[group] + within // 64, within % 64
    planes = bit_planes(values, word, bit, int(spans.sum()))
    used = np.zeros(int(spans.sum()), np.uint64)
    np.bitwise_or.at(used, word, np.uint64(1) << bit.astype(np.uint64))
    member = np.zeros(len(used) * 64, np.int64)
    member[word * 64 + bit] = np.arange(len(values))
    # A value is compared with the words up to its own, so each pair is met once.
    todo, label = np.cumsum(within // 64 + 1), np.arange(len(values))
    for low in range(0, int(todo[-1]), _PAIRS_AT_ONCE):
        pair = np.arange(low, min(low + _PAIRS_AT_ONCE, int(todo[-1])))
        query = np.searchsorted(todo, pair, side="right")
        at = word[query] - (todo[query] - 1 - pair)
        alive, close = close_words(planes, used, at, values[query], radius)
        hits = np.flatnonzero(np.unpackbits(close.view(np.uint8), bitorder="little"))
        label = merge_labels(label, query[alive[hits // 64]], member[at[alive[hits // 64]] * 64 + hits % 64])
    moved = np.flatnonzero(label != np.arange(len(values)))
    return values[moved], values[label[moved]]


def _piece_masks(radius: int) -> list[int]:
    """One mask for each pair of the ``radius + 2`` pieces of a fingerprint."""
    edges = [64 * i // (radius + 2) for i in range(radius + 3)]
    pieces = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [x | y for x, y in combinations(pieces, 2)]


def _buckets(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Each fingerprint as ``value`` with every ``bucket`` in which it is compared.

    Fingerprints of a large bucket go to one bucket for each pair of blocks with their own,
    so any two of them still meet.
    """
    name = fingerprints.columns[0]
    signed = [m - (1 << 64) if m >> 63 else m for m in _piece_masks(radius)]
    keys = F.array(*(F.xxhash64(F.lit(i), F.col(name).bitwiseAND(F.lit(m)))
                     for i, m in enumerate(signed)))
    dealt = fingerprints.select(F.col(name).alias("value"), F.explode(keys).alias("bucket"))
    large = (dealt.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
             .where("blocks > 1"))
    own = F.pmod(F.xxhash64("value"), F.col("blocks"))
    pairs = F.transform(F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda x: x != own),
                        lambda x: F.xxhash64("bucket", F.least(x, own), F.greatest(x, own)))
    return dealt.join(F.broadcast(large), "bucket", "left").select("value", F.explode(
        F.when(F.col("blocks").isNull(), F.array("bucket")).otherwise(pairs)).alias("bucket"))


def fingerprint_links(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """Edges (a, b) that join all distinct fingerprints linked within the radius.

    ``fingerprints`` has one column of distinct signed longs.
    """
    ship(fingerprints.sparkSession)
    dealt = _buckets(fingerprints, radius).repartition("bucket").sortWithinPartitions("bucket")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            value, bucket = (batch[c].to_numpy(zero_copy_only=False) for c in ("value", "bucket"))
            if not len(bucket):
                continue
            last = int(np.searchsorted(bucket, bucket[-1]))  # the last bucket may go on
            if last or held and held[-1][0][-1] != bucket[0]:
                cut = last if last else 0
                yield found([*held, (bucket[:cut], value[:cut])])
                held = []
            held.append((bucket[last:], value[last:]))
        if held:
            yield found(held)

    def found(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        bucket, value = (np.concatenate(x) for x in zip(*parts))
        a, b = bucket_links(bucket, value.view(np.uint64), radius)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))],
                                          names=["a", "b"])

    return dealt.mapInArrow(links, "a long, b long")


def simhash_groups(docs: DataFrame, shingle: int = 3, radius: int = 3, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """``key``, ``fingerprint`` (signed long) and ``component_id`` for every row of ``docs``.

    component_id is the smallest key among all rows whose fingerprints are linked, over any
    number of steps. Null and empty texts have fingerprint 0 and link like any other; a
    null key gives no component its name. Repeated rows come back repeated.
    """
    marked = materialize(docs.select(F.col(key).alias("key"), simhash(docs, shingle, text)
                                     .alias("fingerprint")), "simhash")
    distinct = materialize(marked.groupBy("fingerprint").agg(F.min("key").alias("least")), "simhash")
    group = connected_components(fingerprint_links(distinct.select("fingerprint"), radius))
    labelled = distinct.join(group, distinct.fingerprint == group.node, "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    least = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    named = labelled.join(least, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(F.col("key").alias(key), "fingerprint",
                                                    "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = 3, radius: int = 3, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """One row of ``docs`` for each group of near copies, with all its columns.

    The row with the smallest key stays. Of repeated rows with that key, the one with the
    smallest hash of its text stays, and one of those with equal texts. Rows without a key
    come after all others.
    """
    place = F.struct(F.col(key).isNull().alias("last"), F.col(key).alias("key"),
                     F.xxhash64(F.col(text)).alias("hash"), F.monotonically_increasing_id().alias("row"))
    marked = materialize(docs.withColumns({"_place": place, "_fingerprint": simhash(docs, shingle, text)}),
                         "simhash")
    first = materialize(marked.groupBy("_fingerprint").agg(F.min("_place").alias("place")), "simhash")
    group = connected_components(fingerprint_links(first.select("_fingerprint"), radius))
    kept = (first.join(group, F.col("_fingerprint") == F.col("node"), "left")
            .groupBy(F.coalesce("component", "_fingerprint")).agg(F.min("place").alias("place"))
            .select(F.col("place.row").alias("_kept")))
    return marked.join(kept, F.col("_place.row") == F.col("_kept"), "left_semi").select(*docs.columns)
