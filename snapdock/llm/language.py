"""Language identification with interpolated Kneser-Ney character models.

Every language has a character model of order ``ORDER``. The n-grams of all languages stand
in one sorted array of hashes for each order, with a column of log probabilities for each
language; contexts' back-off weights are stored alike. A text goes to the language with the
lowest cross-entropy a character.

Models see words with a boundary on either side, lower-cased; digits, punctuation and white
space of ASCII part words. A word's probability depends on the word alone, so each distinct
word of a block of texts is looked up once.

Confidence is the posterior over languages at a temperature fitted on held-back texts. A
text is rejected when it is less likely under its own language than nearly all held-back
texts of that language.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdock.functions.shipping import ship
from snapdock.llm.draws import fraction
from snapdock.llm.text_arrays import Block, WordClass, blocks, mix, text_of_word, window_hashes, words

ORDER = 4
SAMPLE_ROWS = 1600
BLOCK_BYTES = 4 << 20
UNKNOWN = "und"
#: The one-character n-gram of a word boundary.
BOUNDARY = window_hashes(mix(np.array([0x20], np.uint64)), 1)[0]
WORDS = WordClass(bytes([*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]), lower_ascii=True)


class Grams(NamedTuple):
    """Sorted hashes with one row of values each, a column for each language; the last row
    holds for all other hashes."""
    keys: np.ndarray
    values: np.ndarray

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.keys, hashes)
        at[self.keys.take(at, mode="clip") != hashes] = len(self.keys)
        return self.values.take(at, axis=0)


class LanguageModel(NamedTuple):
    """``grams[k]`` and ``backoff[k]`` are those of order k + 1 (values are natural logs)."""
    languages: list[str]
    grams: list[Grams]
    backoff: list[Grams]
    unseen: np.ndarray
    temperature: float
    limit: np.ndarray


class Letters(NamedTuple):
    """Characters of distinct words, each word ended by a space; ``reach`` is the number of
    characters since the boundary before the word, ``ends`` the spaces' positions."""
    codes: np.ndarray
    reach: np.ndarray
    ends: np.ndarray


def _letters(block: Block, starts: np.ndarray, ends: np.ndarray) -> Letters:
    sizes = ends - starts + 1
    last = np.cumsum(sizes) - 1
    at = np.repeat(starts - (last + 1 - sizes), sizes) + np.arange(last[-1] + 1 if len(last) else 0)
    data = block.data[np.minimum(at, len(block.data) - 1)] if len(at) else block.data[:0]
    data[last] = 0x20
    text = data.tobytes().decode("utf-8", "replace").lower()
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    space = np.flatnonzero(codes == 0x20)
    begin = np.append(-1, space[:-1])[:len(space)]
    return Letters(codes, np.arange(len(codes)) - np.repeat(begin, space - begin), space)


def _gram_hashes(letters: Letters) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each order the positions where an n-gram within one word ends, and its hashes.

    The boundary before a word is the space that ends the one before; one is put in front.
    """
    codes = mix(np.append(np.uint64(0x20), letters.codes))
    out = []
    for order in range(1, ORDER + 1):
        at = np.flatnonzero(letters.reach + 1 >= order)
        out.append((at, window_hashes(codes, order)[at + 2 - order]))
    return out


def _before(at: np.ndarray, hashes: np.ndarray, size: int) -> np.ndarray:
    """For each position, and the one past the last, the n-gram that ends right before it."""
    out = np.full(size + 1, BOUNDARY)
    out[at + 1] = hashes
    return out


def _log_probabilities(model: LanguageModel, letters: Letters) -> np.ndarray:
    """A row for each character, a column for each language.

    Runs of characters across a boundary need no mask: no model holds any.
    """
    codes = mix(np.append(np.full(ORDER, 0x20, np.uint64), letters.codes))
    out = np.tile(model.unseen, (len(letters.codes), 1))
    for order in range(1, ORDER + 1):
        if order > 1:
            out += model.backoff[order - 1].look_up(hashes[:-1])
        hashes = window_hashes(codes[ORDER - order:], order)
        stored = model.grams[order - 1].look_up(hashes[1:])
        np.copyto(out, stored, where=stored == stored)
    return out


def _distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A word for each distinct hash, and the number of each word's hash among them."""
    order = np.argsort(hashes, kind="stable")
    new = np.append(True, hashes[order][1:] != hashes[order][:-1])
    which = np.empty(len(order), np.int64)
    which[order] = np.cumsum(new) - 1
    return order[new], which


def _is_letter(codes: np.ndarray) -> np.ndarray:
    seen = np.zeros(0x110000, bool)
    seen[codes] = True
    seen[[c for c in np.flatnonzero(seen) if not chr(c).isalpha()]] = False
    return seen[codes]


def cross_entropies(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Nats a character under each language, and the number of characters (0: no letter)."""
    total = np.zeros((len(texts), len(model.languages)))
    length = np.zeros(len(texts))
    for block in blocks(texts, BLOCK_BYTES):
        found = words(block, WORDS)
        if not len(found.hashes):
            continue
        first, which = _distinct(found.hashes)
        letters = _letters(block, found.starts[first], found.ends[first])
        begin = np.append(0, letters.ends[:-1] + 1)
        has_letter = np.add.reduceat(_is_letter(letters.codes), begin, dtype=np.int64) > 0
        scores = np.add.reduceat(_log_probabilities(model, letters), begin, axis=0, dtype=np.float64) * has_letter[:, None]
        sizes = (letters.ends - begin + 1) * has_letter
        owner, n = text_of_word(found.first), len(found.first) - 1
        rows = slice(block.row, block.row + n)
        length[rows] = np.bincount(owner, sizes[which], n)
        for i in range(len(model.languages)):
            total[rows, i] = np.bincount(owner, scores[which, i], n)
    return -total / np.maximum(length, 1)[:, None], length


def _one_language(texts: pa.Array) -> tuple[list[dict], list[dict], float]:
    """Interpolated Kneser-Ney log probabilities by n-gram and back-off weights by context."""
    found, times = [], []
    for block in blocks(texts, BLOCK_BYTES):
        cut = words(block, WORDS)
        if len(cut.hashes):
            first, which = _distinct(cut.hashes)
            found.append(_letters(block, cut.starts[first], cut.ends[first]))
            ends = found[-1].ends
            times.append(np.repeat(np.bincount(which), np.diff(np.append(-1, ends))))
    codes = np.concatenate([x.codes for x in found]) if found else np.array([0x20], np.uint64)
    reach = np.concatenate([x.reach for x in found]) if found else np.array([1])
    letters = Letters(codes, reach, np.flatnonzero(codes == 0x20))
    times = np.concatenate(times) if times else np.ones(1, np.int64)
    hashed = _gram_hashes(letters)
    ending = [_before(at, hashes, len(codes)) for at, hashes in hashed]
    grams, backoff, below, unseen = [], [], None, 0.0
    for order in range(1, ORDER + 1):
        at, hashes = hashed[order - 1]
        keys, first, of = np.unique(hashes, return_index=True, return_inverse=True)
        counts, at = np.bincount(of, times[at]), at[first]
        if order < ORDER:  # the number of distinct characters before, except at a boundary
            longer_at, longer = hashed[order]
            _, one = np.unique(longer, return_index=True)
            inner = ending[order - 1][longer_at[one] + 1]
            before = np.bincount(np.searchsorted(keys, inner), minlength=len(keys))
            counts = np.where(reach[at] + 1 == order, counts, np.maximum(before, 1))
        context = ending[order - 2][at] if order > 1 else np.zeros(len(keys), np.uint64)
        heads, of = np.unique(context, return_inverse=True)
        once, twice = (counts == 1).sum(), (counts == 2).sum()
        discount = once / (once + 2 * twice) if once and twice else 0.5
        total, kinds = np.bincount(of, counts), np.bincount(of)
        spare = discount * kinds / total
        if order == 1:
            lower = 1.0 / (len(keys) + 1)
            unseen = float(np.log(spare[0] * lower))
        else:
            lower = below[1][np.searchsorted(below[0], ending[order - 2][at + 1])]
        value = np.maximum(counts - discount, 0) / total[of] + spare[of] * lower
        below = keys, value
        grams.append((keys, np.log(value)))
        backoff.append((heads, np.log(spare)))
    return grams, backoff, unseen


def _merged(tables: list[tuple[np.ndarray, np.ndarray]], missing: float) -> Grams:
    keys = np.unique(np.concatenate([k for k, _ in tables]))
    values = np.full((len(keys) + 1, len(tables)), missing, np.float32)
    for i, (own, value) in enumerate(tables):
        values[np.searchsorted(keys, own), i] = value
    return Grams(keys, values)


def fit_arrays(texts: pa.Array, languages: list[str], reject: float = 0.001) -> LanguageModel:
    """Fit on texts with their languages; every fifth text of a language is held back to
    calibrate. ``reject`` is the share of a language's texts that may be rejected."""
    names, kind = np.unique(np.array(languages, dtype=str), return_inverse=True)
    turn = np.zeros(len(kind), int)
    for i in range(len(names)):
        turn[kind == i] = np.arange((kind == i).sum())
    held = turn % 5 == 4
    fitted = [_one_language(texts.filter(pa.array((kind == i) & ~held))) for i in range(len(names))]
    model = LanguageModel(
        [str(n) for n in names], [_merged([f[0][k] for f in fitted], np.nan) for k in range(ORDER)],
        [_merged([f[1][k] for f in fitted], 0.0) for k in range(ORDER)],
        np.array([f[2] for f in fitted], np.float32), 1.0, np.full(len(names), np.inf))
    entropy, length = cross_entropies(model, texts.filter(pa.array(held)))
    entropy, true = entropy[length > 0], kind[held][length > 0]
    if not len(true):
        return model
    own = entropy[np.arange(len(true)), true]
    limit = np.array([_high(own[true == i], reject) for i in range(len(names))])

    def loss(temperature: float) -> float:
        return -np.log(np.maximum(_posterior(entropy, temperature)[np.arange(len(true)), true], 1e-12)).mean()

    temperature = min((2.0 ** i for i in range(-2, 6)), key=loss)
    return model._replace(temperature=temperature, limit=limit)


def _high(values: np.ndarray, share: float) -> float:
    """The value that a normal tail of about ``share`` exceeds."""
    return float(values.mean() + values.std() * np.sqrt(-2 * np.log(share))) if len(values) > 1 else np.inf


def _posterior(entropy: np.ndarray, temperature: float) -> np.ndarray:
    odds = np.exp(-(entropy - entropy.min(1, keepdims=True)) * temperature)
    return odds / odds.sum(1, keepdims=True)


def fit_languages(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel | None:
    """Fit on ``labelled`` (id, text, language); rows without text or language are left out.

    Without any other row there is no model.

    About ``sample_rows`` texts a language reach the driver at most, chosen by a hash of
    their id, so that the fit has a fixed size and reruns agree.
    """
    known = labelled.toDF("id", "text", "language").where("text IS NOT NULL AND language IS NOT NULL")
    sizes = {r["language"]: r["count"] for r in known.groupBy("language").count().collect()}
    if not sizes:
        return None
    shares = F.create_map(*(F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, sample_rows / n))))
    sample = known.where(fraction("id") < shares[F.col("language")]).toArrow().sort_by(
        [("id", "ascending"), ("text", "ascending")])
    return fit_arrays(sample["text"].combine_chunks(), sample["language"].to_pylist())


def detect_language(df: DataFrame, model: LanguageModel | None, text: str = "text") -> Column:
    """A struct column: ``language``, ``score`` (0 to 1) and ``rejected``.

    Null texts and texts without a letter have language ``und``, score 0, and are rejected; so
    have all texts without a model.
    """
    if model is None:
        return F.struct(F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    ship(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<language: string, score: double, rejected: boolean>")
    def detect(texts: pa.Array) -> pa.Array:
        model = shared.value
        entropy, length = cross_entropies(model, texts)
        best, some = entropy.argmin(1), length > 0
        score = np.where(some, _posterior(entropy, model.temperature).max(1), 0.0)
        names = pa.array([*model.languages, UNKNOWN]).take(pa.array(np.where(some, best, len(model.languages))))
        rejected = ~some | (entropy.min(1) > model.limit[best])
        return pa.StructArray.from_arrays([names, pa.array(score), pa.array(rejected)],
                                          ["language", "score", "rejected"])

    return detect(F.col(text))
