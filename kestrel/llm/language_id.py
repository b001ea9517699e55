"""Language identification by Kneser-Ney character models.

Each language gets an interpolated Kneser-Ney model over letters and blanks.
The models share sorted arrays of n-gram hashes; beside each hash stand the
log-probabilities of its last character in every language, all smoothing
included, so a text is scored by a few binary searches per character. The
language with the lowest cross-entropy per character wins. How well texts of a
language usually fit its model is remembered, so texts in none of the known
languages can be rejected.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
ORDER = 4
#: Documents of each language that the models learn from, at most.
MAX_DOCUMENTS = 400
_CHUNK = 1 << 18
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: Whether each code point is a letter.
_IS_LETTER = np.fromiter((chr(point).isalpha() for point in range(0x110000)), dtype=bool, count=0x110000)


def letters(text: str | None) -> np.ndarray:
    """Lower-cased letters as code points, everything else as single blanks."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    if not len(points):
        return points
    points = np.where(_IS_LETTER[points], points, np.uint32(32))
    points = np.concatenate(([np.uint32(32)], points, [np.uint32(32)]))
    return points[np.concatenate(([True], (points[1:] != 32) | (points[:-1] != 32)))]


def gram_hashes(points: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` characters that end at each position from ``size - 1`` on."""
    total = np.zeros(len(points) - size + 1, dtype=np.uint64)
    for step in range(size):
        total = (total + points[step:step + len(total)]) * _MIX
        total ^= total >> np.uint64(31)
    return total


@dataclass
class Models:
    """Per order: sorted n-gram hashes, log-probabilities, and the weight left for shorter contexts."""

    languages: list[str]
    hashes: list[np.ndarray]
    logs: list[np.ndarray]
    left: list[np.ndarray]
    unseen: np.ndarray
    usual: np.ndarray
    spread: np.ndarray

    def _find(self, size: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.hashes[size - 1], hashes)
        at[at == len(self.hashes[size - 1])] = 0
        return at, self.hashes[size - 1][at] == hashes

    def _total(self, points: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
        """Summed log-probabilities of the characters at positions ``at`` after ``size - 1`` others."""
        if not len(at):
            return np.zeros(len(self.languages))
        if size == 0:
            return len(at) * self.unseen
        place, hit = self._find(size, gram_hashes(points, size)[at - size + 1])
        total = self.logs[size - 1][place[hit]].sum(axis=0)
        missed = at[~hit]
        if size > 1 and len(missed):
            place, hit = self._find(size - 1, gram_hashes(points, size - 1)[missed - size + 1])
            total = total + self.left[size - 2][place[hit]].sum(axis=0)
        return total + self._total(points, missed, size - 1)

    def entropies(self, text: str | None) -> np.ndarray | None:
        """Cross-entropy per character in each language, in nats; None without letters."""
        points = letters(text)
        if len(points) < 3:
            return None
        padded = np.concatenate((np.full(ORDER - 2, 32, dtype=np.uint32), points))
        total = np.zeros(len(self.languages))
        for begin in range(ORDER - 1, len(padded), _CHUNK):
            part = padded[begin - ORDER + 1:begin + _CHUNK]
            total += self._total(part, np.arange(ORDER - 1, len(part)), ORDER)
        return -total / (len(padded) - ORDER + 1)

    def identify(self, text: str | None, reject_beyond: float | None = None) -> tuple[str, float]:
        """(language, score). The score is the share of the winner's likelihood per character among
        all languages, sharpened by text length, times how usual its cross-entropy is. Texts without
        letters are unknown, and so are texts that fit worse than usual by more than
        ``reject_beyond`` standard deviations, if given."""
        entropy = self.entropies(text) if self.languages else None
        if entropy is None:
            return UNKNOWN, 0.0
        best = int(np.argmin(entropy))
        excess = max(0.0, (entropy[best] - self.usual[best]) / self.spread[best])
        if reject_beyond is not None and excess > reject_beyond:
            return UNKNOWN, 0.0
        share = 1 / np.exp(-np.minimum((entropy - entropy[best]) * 10, 50)).sum()
        return self.languages[best], float(share / (1 + (excess / 10) ** 2))


def train(texts: list[str], languages: list[str]) -> Models:
    """Fit one model per language on whole texts. Without texts, no language is known."""
    names = sorted(set(languages))
    if not names:
        return Models([], [], [], [], *[np.zeros(0)] * 3)
    points = {name: [] for name in names}
    for text, name in zip(texts, languages):
        own = letters(text)
        if len(own) > 2:
            points[name].append(np.concatenate((np.full(ORDER - 2, 32, dtype=np.uint32), own)))
    grams: list[list[Counter]] = []
    for name in names:
        full: Counter = Counter()
        for own in points[name]:
            windows = np.lib.stride_tricks.sliding_window_view(own, ORDER)
            found, counts = np.unique(windows, axis=0, return_counts=True)
            full.update(dict(zip(map(tuple, found.tolist()), counts.tolist())))
        orders = [full]
        for _ in range(ORDER - 1):  # shorter n-grams count the different characters before them
            orders.append(Counter(gram[1:] for gram in orders[-1]))
        grams.append(orders[::-1])
    alphabet = max(1, len({gram for orders in grams for gram in orders[0]}))
    unseen = np.full(len(names), -np.log(alphabet + 1.0))
    hashes, logs, left = [], [], []
    shorter: dict = {(): np.exp(unseen)}
    for size in range(1, ORDER + 1):
        every = sorted({gram for orders in grams for gram in orders[size - 1]})
        keep, known = {}, {gram: np.zeros(len(names)) for gram in every}
        for column, orders in enumerate(grams):
            counts = orders[size - 1]
            ones, twos = (sum(1 for n in counts.values() if n == m) for m in (1, 2))
            discount = min(0.9, max(0.1, ones / (ones + 2 * twos))) if ones + twos else 0.5
            total, kinds = Counter(), Counter()
            for gram, n in counts.items():
                total[gram[:-1]] += n
                kinds[gram[:-1]] += 1
            for context, n in total.items():
                keep.setdefault(context, np.ones(len(names)))[column] = discount * kinds[context] / n
            for gram, n in counts.items():
                known[gram][column] = (n - discount) / total[gram[:-1]]
        everywhere = np.ones(len(names))
        for gram in every:
            known[gram] += keep.get(gram[:-1], everywhere) * shorter[gram[1:]]
        if size > 1:
            left.append(np.log([keep.get(context, everywhere) for context in previous]).reshape(-1, len(names))[order])
        else:
            unseen = unseen + np.log(keep.get((), everywhere))
        own = np.array([gram_hashes(np.array(gram, dtype=np.uint32), size)[0] for gram in every], dtype=np.uint64)
        order = np.argsort(own)
        hashes.append(own[order])
        logs.append(np.log([known[gram] for gram in every]).reshape(-1, len(names))[order])
        previous, shorter = every, known
    models = Models(names, hashes, logs, left, unseen, np.zeros(len(names)), np.ones(len(names)))
    for column, name in enumerate(names):
        fits = [entropy[column] for text, own in zip(texts, languages) if own == name
                and (entropy := models.entropies(text)) is not None]
        if fits:
            models.usual[column], models.spread[column] = np.mean(fits), np.std(fits) + 0.01
    return models


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
        max_documents: int = MAX_DOCUMENTS) -> Models:
    """Train on at most ``max_documents`` documents of each language, chosen by a hash of id and text.

    Rows without text or language are not used.
    """
    known = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"),
                        F.xxhash64(id_col, text_col).alias("key")).filter("text is not null and lang is not null")
    # A hash below this bound leaves about twice the documents wanted, the smallest hashes are taken.
    # One row per language; all languages are then read in one scan.
    bounds = [(row["lang"], min(2**64 - 1, (2 * max_documents + 50) * 2**64 // row["count"]) - 2**63)
              for row in known.groupBy("lang").count().collect()]
    near = known.join(F.broadcast(docs.sparkSession.createDataFrame(bounds, "lang string, bound long")), "lang").filter(
        F.col("key") <= F.col("bound"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("key", "text"))
    rows = near.withColumn("place", place).filter(F.col("place") <= max_documents).select("text", "lang", "key").collect()
    rows.sort(key=lambda row: (row["key"], row["text"], row["lang"]))
    return train([row["text"] for row in rows], [row["lang"] for row in rows])


def identify_language(text: str | Column, models: Models, reject_beyond: float | None = None) -> Column:
    """struct<lang, score> of a text column; null texts and texts without letters are ``und`` with score 0."""
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("struct<lang: string, score: double>")
    def of(column: pa.Array) -> pa.Array:
        return pa.array([dict(zip(("lang", "score"), models.identify(value, reject_beyond)))
                         for value in column.to_pylist()], kind)

    return of(text)
