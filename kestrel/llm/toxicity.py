"""Toxicity scores from a support vector machine with a subsequence kernel.

Two strings are alike when they share subsequences of ``LENGTH`` characters,
contiguous or with any characters in between, as long as they lie within
``SPAN`` characters. Each skipped character makes them count less. Insults that are
stretched or spelled with inserted characters stay close to the plain ones.

The machine is trained on sentences of labelled documents. A toxic document
has harmless sentences too, so training starts from all of its sentences and
then keeps the ones that the machine itself ranks above nearly every sentence
of harmless documents.
Kernel values are taken to a fixed number of landmark words (Nyström's
method). As the kernel is an inner product of subsequence counts, the trained
machine folds into one weight per subsequence, and scoring a text is a few
table look-ups per character.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of a subsequence, the start of a word counting as one.
LENGTH = 5
#: Characters that a subsequence may stretch over: room for one between any two of its own.
SPAN = 2 * LENGTH - 1
#: What a subsequence still counts for each character that it skips.
DECAY = 0.7
TABLE_BITS = 21
#: Size of the table that tells which beginnings of subsequences can have a weight.
BEGIN_BITS = 19
#: Characters that are scored together: few enough for the processor's cache.
TOGETHER = 1 << 16
#: Bounds of what is trained on: documents of each label, landmark words.
MAX_DOCUMENTS = 700
LANDMARKS = 300

#: Margins at which a word counts as toxic to a degree.
TOXIC_WORD = (0.0, 0.4, 0.8, 1.2)

#: Sentences of toxic documents count as toxic if they lie above this share of
#: the sentences of other documents, from the first round of training to the last.
RARELY_HARMLESS = (0.97, 0.98, 0.99, 0.995)

_CODES = np.random.default_rng(11).integers(1, 2**32, size=(LENGTH, 4096), dtype=np.uint32)
_SENTENCE_END = re.compile(r"[.!?|\n]+")


def characters(text: str) -> np.ndarray:
    """Lower-cased code points with single blanks between and around words."""
    line = " " + " ".join(text.lower().split()) + " "
    return np.frombuffer(line.encode("utf-32-le", "replace"), dtype=np.uint32)


def subsequences(points: np.ndarray):
    """(table places, weight) of the subsequences that start at each character, for every way to skip characters.

    Those that would reach beyond the end hold a character that no text has."""
    size = len(points)
    padded = np.concatenate((points & np.uint32(4095), np.zeros(SPAN, dtype=np.uint32)))
    codes = [table[padded] for table in _CODES]
    # Ways that begin alike come one after the other and share their sums.
    sums, before = [codes[0][:size]] + [None] * (LENGTH - 1), (0,) * LENGTH
    for places in combinations(range(1, SPAN), LENGTH - 1):
        changed = next(i for i in range(LENGTH - 1) if places[i] != before[i])
        for i in range(changed, LENGTH - 1):
            sums[i + 1] = sums[i] + codes[i + 1][places[i]:places[i] + size]
        before = places
        yield (sums[-1] >> np.uint32(32 - TABLE_BITS)).astype(np.intp), DECAY ** (places[-1] - LENGTH + 1)


def _beginnings(codes: list[np.ndarray], size: int):
    """(offset of the last character, sums of codes) for every way to place all but the last character of a subsequence."""
    sums, before = [codes[0][:size]] + [None] * (LENGTH - 2), (0,) * LENGTH
    for places in combinations(range(1, SPAN - 1), LENGTH - 2):
        changed = next(i for i in range(LENGTH - 2) if places[i] != before[i])
        for i in range(changed, LENGTH - 2):
            sums[i + 1] = sums[i] + codes[i + 1][places[i]:places[i] + size]
        before = places
        yield places[-1], sums[-1]


def _begins(words: list[str]) -> np.ndarray:
    """Which beginnings occur in the subsequences of ``words``."""
    found = np.zeros(1 << BEGIN_BITS, dtype=bool)
    for word in words:
        points = characters(word)
        padded = np.concatenate((points & np.uint32(4095), np.zeros(SPAN, dtype=np.uint32)))
        for last, sums in _beginnings([table[padded] for table in _CODES], len(points)):
            found[sums[:max(0, len(points) - last - 1)] >> np.uint32(32 - BEGIN_BITS)] = True
    return found


def _profile(word: str) -> tuple[np.ndarray, np.ndarray]:
    """Table places of the subsequences of one word with the blanks around it, and their weights."""
    points = characters(word)
    found = [(places[:max(0, len(points) - last)], weight) for (places, weight), last in zip(
        subsequences(points), (way[-1] for way in combinations(range(1, SPAN), LENGTH - 1)))]
    places, back = np.unique(np.concatenate([p for p, _ in found]), return_inverse=True)
    counts = np.bincount(back, np.concatenate([np.full(len(p), weight) for p, weight in found]))
    return places, counts / np.linalg.norm(counts)


def _coordinates(sentences: list[str], slot: np.ndarray, dense: np.ndarray) -> np.ndarray:
    """The sum of the rows of ``dense`` that the subsequences of each sentence have, a few sentences at a time."""
    x = np.zeros((len(sentences), dense.shape[1]), dtype=np.float32)
    gap = np.zeros(SPAN, dtype=np.uint32)
    for begin in range(0, len(sentences), 256):
        parts, scales, starts, size = [], [], [], 0
        for sentence in sentences[begin:begin + 256]:
            points = characters(sentence)
            words = _word_starts(points)
            lengths = np.diff(np.append(words, len(points) - 1))
            parts += [points, gap]
            scales += [np.repeat(1 / np.sqrt(lengths), lengths), np.zeros(1 + SPAN)]
            starts.append(size)
            size += len(points) + SPAN
        scale = np.concatenate(scales).astype(np.float32)
        at, rows, weights = [], [], []
        for places, weight in subsequences(np.concatenate(parts)):
            found = slot[places]
            hit = np.flatnonzero((found > 0) & (scale > 0))
            at.append(hit.astype(np.int32))
            rows.append(found[hit])
            weights.append(scale[hit] * np.float32(weight))
        at, rows, weights = map(np.concatenate, (at, rows, weights))
        order = np.argsort(at, kind="stable")
        edges = np.searchsorted(at[order], [*starts, size])
        for number, (first, last) in enumerate(zip(edges, edges[1:])):
            some = order[first:last]
            counts = np.bincount(rows[some], weights[some]) if last > first else np.zeros(1)
            used = np.flatnonzero(counts)
            x[begin + number] = counts[used].astype(np.float32) @ dense[used]
    return x


def _word_starts(points: np.ndarray) -> np.ndarray:
    """Where words start, each with the blank before it; the last blank ends the text."""
    return np.flatnonzero(points == 32)[:-1]


@dataclass
class Machine:
    """Weight per subsequence, which beginnings have any, and the calibration of document features."""

    weights: np.ndarray
    begins: np.ndarray
    bias: float
    mean: np.ndarray
    scale: np.ndarray
    slope: np.ndarray

    def sentence_margins(self, text: str) -> np.ndarray:
        """Signed distance of each sentence from the margin; above 0 is toxic."""
        margins = []
        for sentence in _SENTENCE_END.split(text):
            points = characters(sentence)
            if len(points) > 2:
                margins.append(float(self.word_margins(points).sum()) + self.bias)
        return np.array(margins)

    def character_weights(self, points: np.ndarray) -> np.ndarray:
        """Summed weights of the subsequences that start at each character.

        Most beginnings occur in no landmark, so only the others are completed."""
        total = np.zeros(len(points), dtype=np.float32)
        padded = np.concatenate((points & np.uint32(4095), np.zeros(SPAN, dtype=np.uint32)))
        for start in range(0, len(points), TOGETHER):
            part = padded[start:start + TOGETHER + SPAN]
            size = len(part) - SPAN
            codes = [table[part] for table in _CODES]
            begun = [[] for _ in range(SPAN)]
            for last, sums in _beginnings(codes, size):
                live = np.flatnonzero(self.begins[sums >> np.uint32(32 - BEGIN_BITS)])
                begun[last] += [(live, sums[live])]
            # Shorter beginnings come first, so those that leave room for a last character are at the front.
            ends = np.cumsum([sum(len(live) for live, _ in same) for same in begun])
            live, sums = (np.concatenate(column) for column in zip(*(pair for same in begun for pair in same)))
            found = np.zeros(len(live), dtype=np.float32)
            for place in range(LENGTH - 1, SPAN):
                some = slice(ends[place - 1])
                ended = sums[some] + codes[-1][live[some] + place]
                found[some] += self.weights[ended >> np.uint32(32 - TABLE_BITS)] * np.float32(DECAY ** (place - LENGTH + 1))
            total[start:start + size] = np.bincount(live, found, minlength=size)
        return total

    def word_margins(self, points: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        """What each word adds to the margin of its sentence, from the weights of its characters."""
        weights = self.character_weights(points) if weights is None else weights
        starts = _word_starts(points)
        lengths = np.diff(np.append(starts, len(points) - 1))
        return np.add.reduceat(weights, starts) / np.sqrt(lengths)

    def features(self, texts: list[str]) -> np.ndarray:
        """How many words in a thousand of each text reach each degree of toxicity, as logarithms."""
        points = [characters(text) for text in texts]
        gap = np.zeros(SPAN, dtype=np.uint32)
        weights = self.character_weights(np.concatenate([part for own in points for part in (own, gap)]))
        found, start = np.zeros((len(texts), len(TOXIC_WORD))), 0
        for row, own in zip(found, points):
            if len(own) > 2:
                margins = self.word_margins(own, weights[start:start + len(own)]) + self.bias
                row[:] = np.log1p([1000 * (margins > least).mean() for least in TOXIC_WORD])
            start += len(own) + SPAN
        return found

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Toxicity from 0 to 1 of each text; texts without words get the lowest features."""
        if not texts:
            return np.zeros(0)
        x = (self.features([text or "" for text in texts]) - self.mean) / self.scale
        return 1 / (1 + np.exp(-np.clip(x @ self.slope[:-1] + self.slope[-1], -30, 30)))

    def score(self, text: str | None) -> float:
        return float(self.scores([text])[0])


def _sentences(texts: list[str], labels: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Distinct sentences, each with the number of the first text that has it.

    Copies of a document would otherwise make its words look telling."""
    owner: dict[str, int] = {}
    for number in np.argsort(labels, kind="stable"):
        for sentence in _SENTENCE_END.split(texts[number]):
            line = " ".join(sentence.lower().split())
            if line:
                owner.setdefault(line, int(number))
    return list(owner), np.array(list(owner.values()))


def _landmarks(sentences: list[str], toxic: np.ndarray, count: int) -> list[str]:
    """Words that tell sentences of toxic documents from others best, and common ones."""
    seen = [Counter(), Counter()]
    for sentence, label in zip(sentences, toxic):
        # Shorter words have no subsequence, even with the blanks around them.
        seen[int(label)].update({word for word in sentence.split(" ") if len(word) >= LENGTH - 2})
    n_toxic, n_clean = max(1, int(toxic.sum())), max(1, int((~toxic).sum()))
    apart = {w: (n / n_toxic - seen[0][w] / n_clean) / np.sqrt((n + seen[0][w]) / (n_toxic + n_clean))
             for w, n in seen[1].items()}
    marked = sorted(apart, key=lambda w: (-apart[w], w))[: count * 3 // 4]
    known = set(marked)
    common = [w for w, _ in sorted(seen[0].items(), key=lambda x: (-x[1], x[0])) if w not in known]
    return marked + common[: count - len(marked)]


def _svm(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1e-3, steps: int = 60) -> np.ndarray:
    """Linear machine with squared hinge loss, by Newton steps over the rows inside the margin.

    Rows of weight 0 don't count. The last coefficient is the constant, at most 0:
    otherwise short sentences would be toxic whatever their words are. Rows
    are read a few at a time, so memory stays with the data."""
    width = x.shape[1]
    w, inside = np.zeros(width + 1), None
    for _ in range(steps):
        now = (y * (x @ w[:-1].astype(np.float32) + w[-1]) < 1) & (weight > 0)
        if inside is not None and (now == inside).all():
            break
        inside, rows = now, np.flatnonzero(now)
        gram, target = np.eye(width + 1) * penalty, np.zeros(width + 1)
        for begin in range(0, len(rows), 4096):
            some = rows[begin:begin + 4096]
            part = np.column_stack((x[some], np.ones(len(some), dtype=np.float32)))
            weighted = part * weight[some, None]
            gram += weighted.T @ part
            target += weighted.T @ y[some]
        w = np.linalg.solve(gram, target)
        if w[-1] > 0:
            w = np.append(np.linalg.solve(gram[:-1, :-1], target[:-1]), 0.0)
    return w


def train(texts: list[str], labels: np.ndarray, toxic_share: float | None = None,
          landmarks: int = LANDMARKS) -> Machine:
    """Fit the machine on whole texts with their 0/1 labels.

    ``toxic_share`` is the share of toxic documents where the machine will be
    used, if the given texts have another. If only one label
    occurs, or no word is long enough to tell, every text scores the share of toxic ones.
    """
    labels = np.asarray(labels, dtype=float)
    empty = np.zeros(1 << TABLE_BITS, dtype=np.float32)
    sentences, owner = _sentences(texts, labels)
    of_toxic = labels[owner] == 1 if sentences else np.zeros(0, dtype=bool)
    marks = _landmarks(sentences, of_toxic, landmarks)
    if len(set(labels)) < 2 or not marks:
        rate = min(max(float(labels.mean()) if len(labels) else 0.0, 1e-3), 1 - 1e-3)
        n = len(TOXIC_WORD)
        return Machine(empty, np.zeros(1 << BEGIN_BITS, dtype=bool), 0.0, np.zeros(n), np.ones(n), np.append(np.zeros(n), np.log(rate / (1 - rate))))
    profiles = [_profile(mark) for mark in marks]
    used = np.unique(np.concatenate([places for places, _ in profiles]))
    slot = np.zeros(1 << TABLE_BITS, dtype=np.int32)
    slot[used] = np.arange(1, len(used) + 1)
    dense = np.zeros((len(used) + 1, len(marks)), dtype=np.float32)
    for column, (places, counts) in enumerate(profiles):
        dense[slot[places], column] = counts
    # Nyström: coordinates in the space that the landmarks span.
    values, vectors = np.linalg.eigh(dense.T @ dense + 1e-3 * np.eye(len(marks)))
    to_space = (vectors / np.sqrt(values)).astype(np.float32)
    dense = dense @ to_space

    x = _coordinates(sentences, slot, dense)
    positive = of_toxic.copy()
    for share in (*RARELY_HARMLESS, None):
        weight = np.where(positive, 0.5 / max(1, positive.sum()),
                          np.where(of_toxic, 0, 0.5 / max(1, (~of_toxic).sum()))).astype(np.float32)
        w = _svm(x, np.where(positive, 1, -1).astype(np.float32), weight)
        margin = x @ w[:-1].astype(np.float32) + w[-1]
        if share is None:
            break
        chosen = of_toxic & (margin > np.quantile(margin[~of_toxic], share))
        positive = chosen if chosen.any() else positive
    weights = empty
    weights[used] = dense[1:] @ w[:-1]
    machine = Machine(weights, _begins(marks), float(w[-1]), np.zeros(0), np.ones(0), np.zeros(0))
    features = np.concatenate([machine.features([text]) for text in texts])
    machine.mean, machine.scale = features.mean(axis=0), features.std(axis=0) + 1e-6
    machine.slope = _logistic((features - machine.mean) / machine.scale, labels)
    if toxic_share is not None:
        odds = [min(max(share, 1e-3), 1 - 1e-3) for share in (toxic_share, labels.mean())]
        machine.slope[-1] += np.log(odds[0] / (1 - odds[0])) - np.log(odds[1] / (1 - odds[1]))
    return machine


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 30) -> np.ndarray:
    x = np.column_stack((x, np.ones(len(x))))
    w, ridge = np.zeros(x.shape[1]), np.diag([penalty] * (x.shape[1] - 1) + [1e-6])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + ridge, x.T @ (p - y) + ridge @ w)
    return w


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
        max_documents: int = MAX_DOCUMENTS) -> Machine:
    """Train on labelled documents: at most ``max_documents`` of each label, chosen by a hash of the id.

    ``labels`` has the id and a 0/1 label; rows with nulls are not used. The
    chosen ids are few, so the documents are only scanned.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).filter(
        "id is not null and label in (0, 1)")
    share = known.agg(F.avg("label")).first()[0]
    chosen = None
    for label in (0, 1):
        part = known.filter(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(max_documents)
        chosen = part if chosen is None else chosen.unionByName(part)
    # At most twice max_documents ids.
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(chosen), "id").select("id", "text", "label").collect()
    rows.sort(key=lambda row: (row["id"], row["text"] or ""))
    return train([row["text"] or "" for row in rows], np.array([row["label"] for row in rows]), share)


def toxicity_score(text: str | Column, machine: Machine) -> Column:
    """Toxicity of a text column, from 0 to 1. Null and blank texts score as texts without toxic words."""
    @F.arrow_udf("double")
    def of(column: pa.Array) -> pa.Array:
        scores, waiting, size = [], [], 0
        for value in column:
            waiting.append(value.as_py())
            size += len(waiting[-1] or "")
            if size >= TOGETHER:
                scores.append(machine.scores(waiting))
                waiting, size = [], 0
        return pa.array(np.concatenate([*scores, machine.scores(waiting)]), pa.float64())

    return of(text)
