"""Language identification with character language models.

Each language has an interpolated Kneser-Ney model over runs of four
characters.  Texts are folded first: letters to lower case, all else to single
blanks.  Four UTF-16 units fill one 64-bit number, which serves as the key of
the sorted arrays that hold the models.

All that tells a gram's chance shares its two middle characters, but for the
chances of pairs and single characters.  So the models are cut into parts by
these two, as many as the number of grams asks for; a worker holds one at a time.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.rows import with_computed
from tillsight.llm.words import distinct, each_text

ORDER = 4
SLICE_CHARACTERS = 300_000
FLUSH_GRAMS = 500_000
PART_CHANCES = 12_000_000     # grams times languages in a part of the models, about 25 bytes each
LENGTHS = (20, 100, 500)      # texts are calibrated against texts of like length
_START, _BLANK = 0xFFFF, 32


def _folding() -> np.ndarray:
    folded = np.full(1 << 16, _BLANK, dtype=np.uint16)
    for code in range(1 << 16):
        character = chr(code)
        if unicodedata.category(character)[0] in "LM" or 0xD800 <= code < 0xE000:
            lower = character.lower()
            folded[code] = ord(lower) if len(lower) == 1 and ord(lower) < 1 << 16 else code
    folded[_START] = _START
    return folded


FOLDING = _folding()


def grams(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For slices of the texts: position of the first, each text's offsets in
    the grams, the grams, and the number of letters of each text."""
    first, size, batch = 0, 0, []
    for i, text in enumerate(chain(each_text(column), [""])):
        if batch and (size > SLICE_CHARACTERS or i == len(column)):
            units = np.frombuffer(b"".join(batch), dtype=np.uint16)
            ends = np.cumsum([len(x) // 2 for x in batch])
            codes = FOLDING[units]
            keep = np.ones(len(codes), dtype=bool)
            keep[1:] = (codes[1:] != _BLANK) | (codes[:-1] != _BLANK)
            codes = codes[keep]
            real = codes != _START
            kept = np.concatenate([[0], np.cumsum(keep)])[np.concatenate([[0], ends])]
            letters = np.concatenate([[0], np.cumsum(real & (codes != _BLANK))])
            wide = np.concatenate([np.full(ORDER - 1, _START, dtype=np.uint64), codes.astype(np.uint64)])
            joined = wide[ORDER - 1:].copy()
            for back in range(1, ORDER):
                joined |= wide[ORDER - 1 - back:-back] << np.uint64(16 * back)
            yield first, np.concatenate([[0], np.cumsum(real)])[kept], joined[real], np.diff(letters[kept])
            first, size, batch = i, 0, []
        if i < len(column):
            batch.append(b"\xff" * (2 * ORDER - 2) + text.encode("utf-16-le", "surrogatepass"))
            size += len(batch[-1]) // 2


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, inverse = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(inverse, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

    def flushed(language: str) -> pa.RecordBatch:
        keys, counts = _merged(held.pop(language))
        return pa.RecordBatch.from_arrays([pa.array([language] * len(keys)), pa.array(keys.view(np.int64)), pa.array(counts)],
                                          names=["language", "gram", "n"])

    for batch in batches:
        languages = np.array(batch.column(0).to_pylist(), dtype=object)
        for first, offsets, found, _ in grams(batch.column(1)):
            own = languages[first:first + len(offsets) - 1]
            for language in set(own):
                parts = held.setdefault(language, [])
                parts.append(np.unique(found[np.repeat(own == language, np.diff(offsets))], return_counts=True))
                if sum(len(k) for k, _ in parts) > FLUSH_GRAMS:
                    parts[:] = [_merged(parts)]
                    if len(parts[0][0]) > FLUSH_GRAMS // 2:
                        yield flushed(language)
    for language in list(held):
        yield flushed(language)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return np.zeros(len(wanted), dtype=np.int64), np.zeros(len(wanted), dtype=bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


# What the parts are ordered by: a gram's third character, then its second.
_PLACE = "shiftleft(shiftrightunsigned(gram, 16) & 65535L, 16) | (shiftrightunsigned(gram, 32) & 65535L)"


def _places(found: np.ndarray) -> np.ndarray:
    low = np.uint64(0xFFFF)
    return (found >> np.uint64(16) & low) << np.uint64(16) | (found >> np.uint64(32) & low)


@dataclass
class _Part:
    """Log2 probabilities of all languages, by gram; index 0 has single characters."""

    keys: list[np.ndarray]
    chances: list[np.ndarray]
    contexts: list[np.ndarray]
    weights: list[np.ndarray]      # what a context leaves to the next shorter gram
    unseen: np.ndarray             # of a character that no language has

    def bits(self, found: np.ndarray) -> np.ndarray:
        """Bits that each language needs for each gram's last character."""
        order = np.argsort(found)
        fresh = np.ones(len(found), dtype=bool)
        fresh[1:] = found[order[1:]] != found[order[:-1]]
        place = np.empty(len(found), dtype=np.int64)
        place[order] = np.cumsum(fresh) - 1
        return self._distinct_bits(found[order[fresh]])[place]

    def _distinct_bits(self, found: np.ndarray) -> np.ndarray:
        out = np.zeros((len(found), len(self.unseen)), dtype=np.float32)
        rest = np.arange(len(found))
        for n in range(ORDER, 0, -1):
            gram = found[rest] & np.uint64((1 << (16 * n)) - 1)
            at, hit = _find(self.keys[n - 1], gram)
            out[rest[hit]] -= self.chances[n - 1][at[hit]]
            rest, gram = rest[~hit], gram[~hit]
            if not len(rest):
                return out
            if n > 1:
                at, hit = _find(self.contexts[n - 1], gram >> np.uint64(16))
                out[rest[hit]] -= self.weights[n - 1][at[hit]]
        out[rest] -= self.unseen
        return out


@dataclass
class LanguageModel:
    """The models of all languages, in parts that the workers fetch."""

    languages: list[str]
    starts: np.ndarray             # the first place of each part
    parts: list[Broadcast]
    limits: np.ndarray | None = None

    def bits(self, found: np.ndarray) -> np.ndarray:
        """Bits that each language needs for each gram's last character."""
        out = np.zeros((len(found), len(self.languages)), dtype=np.float32)
        part = np.searchsorted(self.starts, _places(found), side="right") - 1
        for i, shipped in enumerate(self.parts):
            own = np.flatnonzero(part == i)
            if len(own):
                out[own] = _Part(**shipped.value).bits(found[own])
            if len(self.parts) > 1:     # it stays on disk, to be read again
                vars(shipped).pop("_value", None)
        return out


def _kneser_ney(levels: list[list[tuple[np.ndarray, np.ndarray]]], discounts: np.ndarray) -> _Part:
    """levels: grams and their counts, for each length and language."""
    k = len(levels[0])
    model = _Part([], [], [], [], np.zeros(k))
    lower_keys, lower = np.zeros(1, dtype=np.uint64), np.zeros((1, k))
    alphabet = len(distinct(np.concatenate([keys for keys, _ in levels[0]]))) + 1
    lower[:] = 1 / alphabet
    for n, level in enumerate(levels, 1):
        keys = distinct(np.concatenate([x for x, _ in level]))
        contexts = distinct(keys >> np.uint64(16))
        seen, weight = np.zeros((len(keys), k)), np.ones((len(contexts), k))
        for j, (own, count) in enumerate(level):
            discount = discounts[n - 1, j]
            at = np.searchsorted(contexts, own >> np.uint64(16))
            total = np.bincount(at, count, len(contexts))
            kinds = np.bincount(at, minlength=len(contexts))
            seen[np.searchsorted(keys, own), j] = (count - discount) / total[at]
            weight[total > 0, j] = discount * kinds[total > 0] / total[total > 0]
        shorter = np.searchsorted(lower_keys, keys & np.uint64((1 << (16 * (n - 1))) - 1))
        chance = seen + weight[np.searchsorted(contexts, keys >> np.uint64(16))] * lower[shorter]
        if n == 1:
            model.unseen = np.log2(weight[0] / alphabet)
        model.keys.append(keys)
        model.chances.append(np.log2(chance).astype(np.float32))
        model.contexts.append(contexts)
        model.weights.append(np.log2(weight).astype(np.float32))
        lower_keys, lower = keys, chance
    return model


def _score(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, "und"], dtype=object)
        for batch in batches:
            for first, offsets, found, letters in grams(batch.column(1)):
                n = np.diff(offsets)
                none = letters == 0
                if not model.languages:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(first, len(n)), pa.array(["und"] * len(n)), pa.array(np.zeros(len(n))),
                         pa.nulls(len(n), pa.float64()), pa.array(n), pa.array(none)],
                        names=["row", "language", "language_score", "cross_entropy", "n_characters", "rejected"])
                    continue
                sums = np.concatenate([np.zeros((1, len(model.languages))), np.cumsum(model.bits(found), axis=0, dtype=np.float64)])
                entropy = (sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(n, 1)[:, None]
                best = entropy.argmin(axis=1)
                lowest = entropy.min(axis=1)
                # neighbouring characters tell much the same: count 50 at most
                score = 1 / np.exp2((lowest[:, None] - entropy) * np.minimum(n, 50)[:, None]).sum(axis=1)
                rejected = none.copy()
                if model.limits is not None:
                    rejected |= lowest > model.limits[np.searchsorted(LENGTHS, n, side="right")]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(n)), pa.array(names[np.where(none, -1, best)], pa.string()), pa.array(np.where(none, 0.0, score)),
                     pa.array(lowest, mask=none), pa.array(n), pa.array(rejected)],
                    names=["row", "language", "language_score", "cross_entropy", "n_characters", "rejected"])
    return run


ADDED = "language string, language_score double, cross_entropy double, n_characters long, rejected boolean"


def _levels(counted: DataFrame) -> list[DataFrame]:
    """``language, gram, n`` for grams of one character up to ``ORDER``."""
    levels = [counted.persist()]
    for n in range(ORDER - 1, 0, -1):  # shorter grams count the different characters ahead of them
        shorter = F.col("gram").bitwiseAND(F.lit((1 << (16 * n)) - 1))
        levels.insert(0, levels[0].groupBy("language", shorter.alias("gram")).agg(F.count("*").alias("n")).persist())
    return levels


def _part(levels: list[DataFrame], languages: list[str], discounts: np.ndarray, low: int, high: int) -> _Part:
    """The part for the places from ``low`` to below ``high``."""
    chosen = []
    for n, level in enumerate(levels, 1):
        first = low if n > 2 else low >> 16 << 16 if n == 2 else 0      # pairs have no second character, single ones no place
        chosen.append(level.filter((F.expr(_PLACE) >= first) & (F.expr(_PLACE) < high)).toArrow())
    arrays = []
    for table in chosen:
        owner = pc.index_in(table["language"], value_set=pa.array(languages, pa.string())).to_numpy()
        keys, counts = table["gram"].to_numpy().view(np.uint64), table["n"].to_numpy()
        order = np.argsort(keys)
        owner, keys, counts = owner[order], keys[order], counts[order]
        arrays.append([(keys[owner == j], counts[owner == j]) for j in range(len(languages))])
    return _kneser_ney(arrays, discounts)


def train_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang", part_chances: int = PART_CHANCES) -> LanguageModel:
    """Fit a model for each value of ``lang``, from every gram of every labelled text.

    A part of the models holds about ``part_chances`` grams times languages;
    their number grows with the grams, and the results don't depend on it.
    A text will be rejected beyond the highest cross-entropy among all labelled
    texts of like length or longer, and a half more.  Rows without text or language are ignored.  With nothing to learn
    from, all texts will be ``und``, and those with letters not rejected.
    """
    labelled = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).filter("lang is not null and text is not null")
    levels = _levels(labelled.select("lang", "text").mapInArrow(_count, "language string, gram long, n long")
                     .groupBy("language", "gram").agg(F.sum("n").alias("n")))
    sizes = [{r["language"]: r for r in level.groupBy("language").agg(
        F.count("*").alias("grams"), F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")).collect()}
        for level in reversed(levels)][::-1]
    languages = sorted(sizes[0])
    discounts = np.array([[r["once"] / (r["once"] + 2 * r["twice"]) if r["once"] and r["twice"] else 0.5
                           for r in map(level.get, languages)] for level in sizes])
    n_parts = -(-sum(r["grams"] for r in sizes[-1].values()) * len(languages) // part_chances)
    starts = [0]
    if n_parts > 1:
        cuts = levels[-1].select(F.expr(_PLACE).alias("place")).approxQuantile("place", [i / n_parts for i in range(1, n_parts)], 0.1 / n_parts)
        starts = sorted({0, *map(int, cuts)})
    context = labelled.sparkSession.sparkContext
    parts = [context.broadcast(vars(_part(levels, languages, discounts, low, high)))
             for low, high in zip(starts, [*starts[1:], 1 << 32], strict=True) if languages]
    for level in levels:
        level.unpersist()
    model = LanguageModel(languages, np.array(starts, dtype=np.uint64), parts)
    if not languages:
        return model
    lengths = F.lit(0)
    for length in LENGTHS:
        lengths = lengths + (F.col("n_characters") >= length).cast("int")
    highest = {r["class"]: r["most"] for r in identify_languages(labelled, model)
               .filter("language != 'und'").groupBy(lengths.alias("class")).agg(F.max("cross_entropy").alias("most")).collect()}
    model.limits = np.array([1.5 * max([highest[c] for c in highest if c >= least], default=np.inf) for least in range(len(LENGTHS) + 1)])
    return model


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The rows of ``docs`` with ``language`` (the lowest cross-entropy),
    ``language_score`` (0 to 1), ``cross_entropy`` in bits a character,
    ``n_characters`` and ``rejected``, which replace columns of those names.

    A text is rejected if no language predicts it about as well as labelled
    texts of like length.  Texts that are null or have no letter are ``und``,
    rejected, with a score of 0.
    """
    return with_computed(docs, [F.col(text).alias("text")], ADDED, _score(model))
