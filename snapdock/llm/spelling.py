"""Spelling variants: words one edit apart, each led back to its most frequent form.

A word is a point in the space of letter counts. One inserted or deleted letter changes one
count by one; one replaced letter adds one to a count and takes one from another. So a word's
near words lie in a small box around it, and a k-d tree finds them without comparing all pairs.

Words are searched by pairs of lengths: those as long as the word, and those one letter
longer. Trees over a sample of each length's words cut the space into boxes of bounded size,
every word is put in its own box and sent as a question to each box in reach, and a task for
each box searches it with a tree of its own. Candidates are verified letter by letter.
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
from snapdock.llm.text_arrays import mix
from snapdock.session import materialize

#: Letters are counted by their code point's remainder, so every script fits.
DIMENSIONS = 32
#: Words that a box holds at most, and sampled points that cut the space into boxes.
BOX_WORDS = 1 << 15
SAMPLE_WORDS = 1 << 16
#: Points in a leaf of the tree within a box.
LEAF_POINTS = 16
#: Pairs of words compared at once.
_PAIRS = 1 << 19


# --------------------------------------------------------------------- letter counts

class Letters(NamedTuple):
    """Code points of several words, one after another; word i has codes[first[i]:first[i + 1]]."""
    codes: np.ndarray
    first: np.ndarray


def letters(words: pa.Array) -> Letters:
    sizes = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le", "surrogatepass"), np.uint32)
    return Letters(codes, np.append(0, np.cumsum(sizes)))


def letter_counts(found: Letters) -> np.ndarray:
    """How often each word has letters of each dimension."""
    n = len(found.first) - 1
    owner = np.repeat(np.arange(n), np.diff(found.first))
    cells = np.bincount(owner * DIMENSIONS + found.codes % DIMENSIONS, minlength=n * DIMENSIONS)
    return cells.reshape(n, DIMENSIONS).astype(np.int32)


class Tree(NamedTuple):
    """A k-d tree. Node i sends points with ``axis`` at most ``cut`` to ``low``, others to
    ``high``; an axis of -1 marks a leaf, whose number is in ``low``."""
    axis: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray
    leaves: int

    @classmethod
    def build(cls, points: np.ndarray, size: int) -> tuple[Tree, list[np.ndarray]]:
        """A tree with at most ``size`` points in a leaf, unless they are all equal, and each leaf's points."""
        nodes, held, todo = [], [], [(np.arange(len(points)), -1, 0)]
        while todo:
            own, above, side = todo.pop()
            if above >= 0:
                nodes[above][side] = len(nodes)
            mine = points[own]
            axis = int(mine.var(0).argmax()) if len(own) > size else -1
            if axis >= 0 and mine[:, axis].min() < (most := mine[:, axis].max()):
                cut = min(int(np.median(mine[:, axis])), int(most) - 1)
                below = mine[:, axis] <= cut
                todo += [(own[below], len(nodes), 2), (own[~below], len(nodes), 3)]
                nodes.append([axis, cut, 0, 0])
            else:
                nodes.append([-1, 0, len(held), 0])
                held.append(own)
        return cls(*np.array(nodes, np.int64).T, len(held)), held

    def home(self, points: np.ndarray) -> np.ndarray:
        """The leaf that each point lies in."""
        at = np.zeros(len(points), np.int64)
        while (inner := np.flatnonzero(self.axis[at] >= 0)).size:
            node = at[inner]
            below = points[inner, self.axis[node]] <= self.cut[node]
            at[inner] = np.where(below, self.low[node], self.high[node])
        return self.low[at]

    def reach(self, points: np.ndarray, fewer: bool) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a point and a leaf that may hold one with one letter more, and with
        ``fewer`` also one letter less."""
        who, node = np.arange(len(points)), np.zeros(len(points), np.int64)
        more, less = np.full((2, len(points)), -1)
        out = []
        while len(who):
            leaf = self.axis[node] < 0
            out.append((who[leaf], self.low[node[leaf]]))
            who, node, more, less = (x[~leaf] for x in (who, node, more, less))
            axis, cut = self.axis[node], self.cut[node]
            at = points[who, axis]
            below = at <= cut
            # The other side is in reach if the one count that may change lies next to the cut.
            up = (at == cut) & ((more < 0) | (more == axis))
            down = (at == cut + 1) & ((less < 0) | (less == axis)) & fewer
            out_up, out_down = np.flatnonzero(up), np.flatnonzero(down)
            next_more, next_less = np.where(up, axis, more), np.where(down, axis, less)
            node = np.concatenate([np.where(below, self.low[node], self.high[node]),
                                   self.high[node[out_up]], self.low[node[out_down]]])
            who = np.concatenate([who, who[out_up], who[out_down]])
            more, less = (np.concatenate([more, next_more[out_up], more[out_down]]),
                          np.concatenate([less, less[out_up], next_less[out_down]]))
        return tuple(np.concatenate(x) for x in zip(*out)) if out else (who, node)


# ------------------------------------------------------------------- search in a box

def _groups(order: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Where each run of equal rows of ``values[order]`` begins, and the end."""
    rows = values[order]
    new = np.append(True, (rows[1:] != rows[:-1]).any(1)) if len(rows) else np.zeros(0, bool)
    return np.append(np.flatnonzero(new), len(rows))


def _expand(first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges ``first`` to ``first + size``: the range and the value of each member."""
    which = np.repeat(np.arange(len(first)), size)
    return which, np.arange(len(which)) - np.repeat(np.cumsum(size) - size, size) + first[which]


def _row_sums(rows: np.ndarray) -> np.ndarray:
    """A weighted sum of each row, which equal rows share and others hardly ever."""
    weights = mix(np.arange(1, rows.shape[1] + 1, dtype=np.uint64))
    return (rows.astype(np.uint64) * weights).sum(1, dtype=np.uint64)


def _one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Which rows of two letter matrices, of equal width or one apart, differ by one edit."""
    width = short.shape[1]
    if long.shape[1] == width:
        return (short != long).sum(1) == 1
    ahead = np.logical_and.accumulate(short == long[:, :width], axis=1).sum(1)
    behind = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(1)
    return ahead + behind >= width


def near_pairs(asked: Letters, held: Letters) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of an asked and a held word one edit apart, in blocks.

    Within each side all words are equally long; held ones as long as the asked, or one letter
    longer. Words with equal letter counts share one point of the tree.
    """
    widths = [int(x.first[1]) for x in (asked, held)]
    small = np.uint8 if max(x.codes.max() for x in (asked, held)) < 256 else np.uint32
    counts = [letter_counts(x) for x in (asked, held)]
    # Words in the order of their counts, so that those of one point stand together.
    orders = [np.lexsort(c.T) for c in counts]
    rows = [x.codes.astype(small).reshape(-1, w)[o] for x, w, o in zip((asked, held), widths, orders)]
    # One edit leaves the first or the last half of a word as it was.
    half = widths[0] // 2
    halves = [[_row_sums(r[:, :half]), _row_sums(r[:, r.shape[1] - widths[0] + half:])] for r in rows]
    starts = [_groups(o, c) for o, c in zip(orders, counts)]
    sizes = [np.diff(s) for s in starts]
    points = [c[o[s[:-1]]] for c, o, s in zip(counts, orders, starts)]
    tree, leaves = Tree.build(points[1], LEAF_POINTS)
    members, leaf_size = np.concatenate(leaves), np.array([len(x) for x in leaves])
    leaf_first = np.cumsum(leaf_size) - leaf_size
    same = widths[0] == widths[1]
    # A near point's sum differs by one letter's weight, less another's if equally long. Most
    # others fail by the first bits of the difference, without a look at their counts.
    sums = [_row_sums(p) for p in points]
    fits, weights = np.zeros(1 << 16, bool), _row_sums(np.eye(DIMENSIONS, dtype=np.int32))
    fits[(weights[:, None] - weights * np.uint64(same)).ravel() >> np.uint64(48)] = True
    step = max(1, _PAIRS // 512)
    for begin in range(0, len(points[0]), step):
        who, leaf = tree.reach(points[0][begin:begin + step], same)
        pair, at = _expand(leaf_first[leaf], leaf_size[leaf])
        who, other = who[pair] + begin, members[at]
        likely = fits[(sums[1][other] - sums[0][who]) >> np.uint64(48)]
        who, other = who[likely], other[likely]
        apart = np.abs(points[0][who] - points[1][other]).sum(1) <= (2 if same else 1)
        who, other = who[apart], other[apart]
        # Each pair of points stands for all pairs of their words.
        pair, x = _expand(starts[0][who], sizes[0][who])
        other = other[pair]
        for first, last in _cuts(sizes[1][other], max(1, _PAIRS * 16 // widths[1])):
            at = other[first:last]
            pair, y = _expand(starts[1][at], sizes[1][at])
            near_x = x[first:last][pair]
            kept = (halves[0][0][near_x] == halves[1][0][y]) | (halves[0][1][near_x] == halves[1][1][y])
            near_x, y = near_x[kept], y[kept]
            near = _one_edit(rows[0][near_x], rows[1][y])
            yield orders[0][near_x[near]], orders[1][y[near]]


def _cuts(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of items whose sizes add up to about ``limit``, one item at least."""
    ends, first = np.cumsum(sizes), 0
    while first < len(sizes):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield first, last
        first = last


def _search_box(asked: pa.Table, held: pa.Table) -> pa.Table:
    """For each word of both sides with near words here: how many, and the most frequent one."""
    schema = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("near", pa.string()), ("near_n", pa.int64())])
    out = []
    if held.num_rows:
        words = held["word"].combine_chunks()
        for size in pc.unique(asked["length"]).to_pylist():
            for inside in (True, False):
                mine = asked.filter(pc.and_(pc.equal(asked["length"], size), pc.equal(asked["inside"], inside)))
                if not mine.num_rows:
                    continue
                sides = [mine, held]
                texts = [mine["word"].combine_chunks(), words]
                ranked = [pc.sort_indices(s.select(["n", "word"]), [("n", "descending"), ("word", "ascending")])
                          .to_numpy() for s in sides]
                place = [np.empty(len(r), np.int64) for r in ranked]
                for p, r in zip(place, ranked):
                    p[r] = np.arange(len(r))
                total = [np.zeros(s.num_rows, np.int64) for s in sides]
                best = [np.full(s.num_rows, max(s.num_rows for s in sides)) for s in sides]
                for pair in near_pairs(letters(texts[0]), letters(texts[1])):
                    for k in (0, 1):
                        total[k] += np.bincount(pair[k], minlength=len(total[k]))
                        np.minimum.at(best[k], pair[k], place[1 - k][pair[1 - k]])
                # In its own box a word is also held, and each pair is found from both ends.
                for k in (0,) if inside else (0, 1):
                    some = np.flatnonzero(total[k])
                    nearest = ranked[1 - k][best[k][some]]
                    out.append(pa.table([texts[k].take(pa.array(some)), pa.array(total[k][some]),
                                         texts[1 - k].take(pa.array(nearest)),
                                         sides[1 - k]["n"].take(pa.array(nearest))], schema=schema))
    return pa.concat_tables(out) if out else schema.empty_table()


# ------------------------------------------------------------------------ DataFrames

def _box_trees(words: DataFrame) -> dict[int, Tree]:
    """A tree for each word length, over a sample of ``SAMPLE_WORDS`` points at most or so."""
    total = words.count()
    share = min(1.0, SAMPLE_WORDS / max(total, 1))
    drawn = words.select("word").where(F.shiftrightunsigned(F.xxhash64("word"), 11) < int(share * (1 << 53)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = letters(batch["word"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.diff(found.first)), pa.array(letter_counts(found).tolist(), pa.list_(pa.int32()))],
                ["length", "counts"])

    sample = drawn.mapInArrow(count, "length long, counts array<int>").toArrow()
    length = sample["length"].to_numpy()
    points = np.array(sample["counts"].to_pylist(), np.int32).reshape(-1, DIMENSIONS)
    size = max(1, int(BOX_WORDS * share))
    return {int(n): Tree.build(points[length == n], size)[0] for n in np.unique(length)}


def _deal(words: DataFrame, trees: dict[int, Tree]) -> DataFrame:
    """Each word in its own box (``held``), and as a question to every box in reach.

    A box of equal length is asked from the lower-numbered one of two, a longer word's box from
    the shorter word, so each pair of boxes meets once.
    """
    shared = words.sparkSession.sparkContext.broadcast(trees)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = letters(batch["word"])
            length, points = np.diff(found.first), letter_counts(found)
            for size in np.unique(length):
                own = np.flatnonzero(length == size)
                tree, longer = (shared.value.get(int(size) + k) for k in (0, 1))
                at = tree.home(points[own]) if tree else np.zeros(len(own), np.int64)
                who, leaf = tree.reach(points[own], True) if tree else (np.arange(len(own)), at)
                who, leaf = np.unique(np.stack([who, leaf]), axis=1)
                who, leaf = who[leaf >= at[who]], leaf[leaf >= at[who]]
                up, up_leaf = longer.reach(points[own], False) if longer else (np.arange(len(own)), 0 * own)
                up, up_leaf = np.unique(np.stack([up, up_leaf]), axis=1)
                rows = np.concatenate([own, own[who], own[up]])
                none = np.zeros(len(up), bool)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([length[own], length[own[who]], length[own[up]] + 1])),
                     pa.array(np.concatenate([at, leaf, up_leaf])), batch["word"].take(pa.array(rows)),
                     batch["n"].take(pa.array(rows)), pa.array(length[rows]),
                     pa.array(np.arange(len(rows)) < len(own)),
                     pa.array(np.concatenate([np.ones(len(own), bool), leaf == at[who], none]))],
                    ["box_length", "box", "word", "n", "length", "held", "inside"])

    return words.mapInArrow(deal, "box_length long, box long, word string, n long, length long, held boolean, "
                                  "inside boolean")


def near_words(words: DataFrame) -> DataFrame:
    """For each word with near words: ``n_near``, how many, and the most frequent one.

    ``words``: distinct ``word`` with its count ``n``. Of equally frequent near words the
    first in code-point order is ``near``, with count ``near_n``. Empty words have none.
    """
    ship(words.sparkSession)
    words = words.select("word", F.col("n").cast("long").alias("n")).where("word <> ''")
    dealt = materialize(_deal(words, _box_trees(words)), "spelling_boxes")
    box = ["box_length", "box"]
    # A box with more words than the sample told is held in parts, and all parts are asked.
    parts = dealt.where("held").groupBy(*box).agg(F.ceil(F.count("*") / BOX_WORDS).cast("int").alias("parts"))
    placed = dealt.join(F.broadcast(parts) if parts.count() < BOX_WORDS else parts, box)
    held = placed.where("held").withColumn("part", F.pmod(F.xxhash64("word"), "parts").cast("int"))
    held = held.toDF(*held.columns)  # columns of its own, as both sides come from one table
    asked = placed.where("NOT held").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    found = asked.groupBy(*box, "part").cogroup(held.groupBy(*box, "part")).applyInArrow(
        lambda a, h: _search_box(a, h), "word string, n_near long, near string, near_n long")
    return found.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")).select(
        "word", "n_near", "best.near", (-F.col("best.less")).alias("near_n"))


def group_spellings(words: DataFrame, shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """Lead each word to its form, a near word at least ``ratio`` times as frequent, and on.

    ``words``: ``word`` with a count ``n``; the counts of equal words add up. Words of fewer
    than ``shortest`` letters or ``least`` occurrences, and null, are left out. Returns word, n,
    ``n_near`` (words one inserted, deleted or replaced letter away), ``form`` with ``form_n``
    (null if no near word is that frequent) and ``root``, where the forms end; a word without a
    form is its own. Counts grow at every step, so chains are short and end.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 at least")
    words = materialize(words.where(F.length("word") >= shortest).groupBy("word").agg(
        F.sum("n").cast("long").alias("n")).where(F.col("n") >= least), "spelling_words")
    form = F.col("near_n") >= F.col("n") * ratio
    named = materialize(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(form, F.col("near")).alias("form"), F.when(form, F.col("near_n")).alias("form_n")), "spelling_forms")
    # Each round doubles the steps that a link spans.
    links = named.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = materialize(links.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling_roots")
        links = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            break
    return named.join(links, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
