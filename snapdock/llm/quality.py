"""Text quality by naive-Bayes support vectors.

Each text becomes the set of byte n-grams it holds (hashed into a fixed number of
slots), and of the runs of one repeated word. Every n-gram's indicator is scaled by the log ratio of its smoothed frequency in
good and bad texts, vectors are scaled to length one, and a linear hinge-loss model is
fitted by dual coordinate descent. Margins become probabilities through a logistic
curve fitted on texts that the model has not seen.

Fitting uses a sample of labelled texts of a bounded size and runs on Spark's driver;
scoring is a narrow pass over the text column.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdock.functions.shipping import ship
from snapdock.llm.draws import fraction
from snapdock.llm.text_arrays import Block, blocks, mix, text_of_word, words

SLOT_BITS = 18
ORDERS = (1, 2)
SAMPLE_ROWS = 6000
BLOCK_BYTES = 512 << 10


class QualityModel(NamedTuple):
    """``ratios`` scale indicators, ``weights`` are those of the scaled indicators."""
    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    shift: float


def _repeats(block: Block) -> np.ndarray:
    """Pairs for runs of one word: a slot for a word said 2, 3, ... 9 or more times in a row."""
    found = words(block)
    owner = text_of_word(found.first)
    same = np.zeros(len(owner), bool)
    same[1:] = (found.hashes[1:] == found.hashes[:-1]) & (owner[1:] == owner[:-1])
    at = np.arange(len(owner))
    run = at - np.maximum.accumulate(np.where(same, 0, at))
    slot = mix(np.minimum(run[same], 8).astype(np.uint64)) >> np.uint64(64 - SLOT_BITS)
    return (owner[same].astype(np.uint64) << np.uint64(SLOT_BITS)) | slot


def _indicators(texts: pa.Array):
    """Blocks of (text index, slot) pairs, each pair once, ordered by text."""
    for block in blocks(texts, BLOCK_BYTES):
        n = len(block.data)
        owner = np.repeat(np.arange(len(block.offsets) - 1, dtype=np.uint64),
                          np.diff(block.offsets))
        end = np.repeat(block.offsets[1:], np.diff(block.offsets))
        code, found = np.zeros(n, np.uint64), []
        for order in range(1, max(ORDERS) + 1):
            code = (code[:n - order + 1] << np.uint64(8)) | block.data[order - 1:]
            if order not in ORDERS or not len(code):
                continue
            slot = mix(code + np.uint64(order << 56)) >> np.uint64(64 - SLOT_BITS)
            whole = np.arange(len(code)) + order <= end[:len(code)]
            found.append(((owner[:len(code)] << np.uint64(SLOT_BITS)) | slot)[whole])
        found.append(_repeats(block))
        pairs = np.sort(np.concatenate(found))
        pairs = pairs[np.append(True, pairs[1:] != pairs[:-1])] if len(pairs) else pairs
        yield (block.row, len(block.offsets) - 1, (pairs >> np.uint64(SLOT_BITS)).astype(np.int64),
               (pairs & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64))


def margins(model: QualityModel, texts: pa.Array) -> np.ndarray:
    """The signed distance of each text from the separating plane; 0 for empty texts."""
    out = np.zeros(len(texts))
    both, squares = model.weights * model.ratios, model.ratios ** 2
    for row, n, owner, slot in _indicators(texts):
        size = np.sqrt(np.bincount(owner, squares[slot], n))
        out[row:row + n] = np.bincount(owner, both[slot], n) / np.maximum(size, 1e-12)
    return out


def _descend(rows: list, values: list, target: np.ndarray, cost: np.ndarray,
             epochs: int, rng: np.random.Generator) -> np.ndarray:
    """Dual coordinate descent for the hinge loss: one dual variable a text."""
    weights, dual = np.zeros(1 << SLOT_BITS), np.zeros(len(rows))
    for _ in range(epochs):
        moved = 0.0
        for i in rng.permutation(len(rows)):
            if not len(rows[i]):
                continue
            gradient = target[i] * (values[i] @ weights[rows[i]]) - 1.0
            new = min(max(dual[i] - gradient, 0.0), cost[i])
            if new != dual[i]:
                weights[rows[i]] += (new - dual[i]) * target[i] * values[i]
                moved = max(moved, abs(new - dual[i]))
                dual[i] = new
        if moved < 1e-3:
            break
    return weights


def _logistic(margin: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve from margin to probability, by Newton steps."""
    inputs = np.stack([margin, np.ones_like(margin)], 1)
    goal = np.where(label > 0, (label.sum() + 1) / (label.sum() + 2), 1 / ((1 - label).sum() + 2))
    at = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ at, -30, 30)))
        pull = inputs.T @ (goal - p) - 1e-3 * at
        curve = (inputs * (p * (1 - p))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, pull)
        at = at + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(at[0]), float(at[1])


def fit_arrays(texts: pa.Array, label: np.ndarray, cost: float = 1.0, epochs: int = 20,
               seed: int = 7) -> QualityModel:
    """Fit on texts with labels 0 and 1.

    With one class only, or without texts, every text scores that class's share.
    """
    label = np.asarray(label, float)
    slots = 1 << SLOT_BITS
    if len(label) == 0 or label.min() == label.max():
        share = (label.sum() + 1) / (len(label) + 2)
        return QualityModel(np.zeros(slots), np.zeros(slots), 0.0, float(np.log(share / (1 - share))))
    rng = np.random.default_rng(seed)
    fold = rng.permutation(len(label)) % 4 == 0
    if len(set(label[fold])) < 2 or len(set(label[~fold])) < 2:
        fold = np.zeros(len(label), bool)
    fitted = ~fold
    rows, counts = [], np.ones((2, slots))
    for _, n, owner, slot in _indicators(texts):
        rows += np.split(slot, np.searchsorted(owner, np.arange(1, n)))
    for i in np.flatnonzero(fitted):
        counts[int(label[i])][rows[i]] += 1
    shares = counts / counts.sum(1, keepdims=True)
    ratios = np.log(shares[1] / shares[0])
    chosen = [rows[i] for i in np.flatnonzero(fitted)]
    values = [ratios[x] / max(np.linalg.norm(ratios[x]), 1e-12) for x in chosen]
    target = np.where(label[fitted] > 0, 1.0, -1.0)
    rare = 0.5 / np.where(target > 0, (target > 0).mean(), (target < 0).mean())
    weights = _descend(chosen, values, target, cost * rare, epochs, rng)
    model = QualityModel(ratios, weights, 1.0, 0.0)
    seen = fold if fold.any() else fitted
    slope, shift = _logistic(margins(model, texts.filter(pa.array(seen))), label[seen])
    return model._replace(slope=slope, shift=shift)


def fit_quality(texts: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on ``texts`` (id, text) joined with ``labels`` (id, 0 or 1).

    At most about ``sample_rows`` labels are used, chosen by a hash of their id, so the
    sample that reaches the driver has a fixed size and reruns agree. Null labels and ids
    whose labels disagree are left out.
    """
    key, label = labels.columns
    agreed = (labels.where(F.col(label).isNotNull()).groupBy(F.col(key).alias("id"))
              .agg(F.min(label).alias("label"), F.max(label).alias("most"))
              .where("label = most AND id IS NOT NULL").select("id", "label"))
    share = sample_rows / max(agreed.count(), 1)
    sample = agreed.where(fraction("id") < min(share, 1.0))
    found = (texts.toDF("id", "text").where("text IS NOT NULL")
             .join(F.broadcast(sample), "id").select("id", "text", "label").toArrow())
    found = found.sort_by([("id", "ascending"), ("text", "ascending")])
    return fit_arrays(found["text"].combine_chunks(), found["label"].to_numpy())


def quality_score(df: DataFrame, model: QualityModel, text: str = "text") -> Column:
    """A column with the probability (0 to 1) that a text is good.

    Null counts as an empty text; an empty text has margin 0 and the score that the
    curve gives it.
    """
    ship(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        model = shared.value
        at = model.slope * margins(model, texts) + model.shift
        return pa.array(1 / (1 + np.exp(-np.clip(at, -30, 30))))

    return score(F.col(text))
