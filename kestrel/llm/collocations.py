"""Phrases whose words stand together more often than their parts suggest.

Words become numbers in order of frequency, so frequent pairs fall into a few
square tiles of the table of all pairs. Well-filled tiles are counted by
address in a dense array, the rest by sorting. Frequent pairs are numbered by
frequency in turn and paired with the next word, which counts longer phrases
the same way. Tasks count stretches of bounded size; the counts of equal
phrases are then summed up by Spark, so no vocabulary has to fit anywhere.

Nearly all different phrases are rare. So only short hashes are counted first,
shorter phrases before longer ones, which can't be more frequent. Which hashes
are frequent enough reaches the tasks as a sieve of fixed size. It may let rare
phrases pass but holds no frequent one back, so it saves work and changes no
result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.frames import staged
from kestrel.llm.words import mix, word_hashes

MAX_WORDS = 3
MIN_COUNT = 10
#: Share of a phrase's places, in percent, from which on a longer phrase replaces it.
ABSORBED = 50
KEEP = 2000
#: Texts without a language are filed under this one.
NO_LANGUAGE = "und"

#: A tile covers 2**TILE_BITS numbers on each side.
TILE_BITS = 10
#: Only the first tiles of each side can be dense; beyond them pairs are rare.
_DENSE_SIDE = 64
#: A tile is dense if it has a place for every so many cells.
FILLED = 8
#: Words that a task counts together.
STRETCH = 1 << 19
#: Parts that are looked up without a shuffle, as very many phrases may share them, and the longest of them.
FREQUENT, FREQUENT_LENGTH = 100_000, 100
#: The sieve has 2**SIEVE_BITS bits, put together from blocks of 2**_BLOCK_BITS.
SIEVE_BITS, _BLOCK_BITS = 26, 16
#: Bits of the hashes that are counted for it, and bytes of text whose hashes are added up together.
CODE_BITS, BUCKET_BYTES = 40, 1 << 24

_STOP = b"."
_STOPS = b".,;:!?\n\x0b\x0c\r"
_TO_STOP = bytes.maketrans(_STOPS, _STOP * len(_STOPS))


def words_and_stops(text: bytes) -> list[bytes]:
    """Words of a text, A-Z in lower case, with ``.`` wherever phrases end."""
    return text.lower().translate(_TO_STOP).replace(_STOP, b" . ").split()


def by_frequency(numbers: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(old number of each new one, renumbered input): 0 becomes the most frequent."""
    order = np.argsort(-np.bincount(numbers, minlength=size), kind="stable")
    rank = np.empty(size, dtype=np.int64)
    rank[order] = np.arange(size)
    return order, rank[numbers]


def count_pairs(left: np.ndarray, right: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count pairs of numbers that are given in order of frequency, ``right`` being below ``width``.

    Returns (codes ``left * width + right`` of the different pairs, their
    counts, which of them stands at each place).
    """
    side, cell = 1 << TILE_BITS, (1 << TILE_BITS) - 1
    at = np.full(len(left), -1, dtype=np.int64)
    near = np.flatnonzero((left < side * _DENSE_SIDE) & (right < side * _DENSE_SIDE))
    tile = (left[near] >> TILE_BITS) * _DENSE_SIDE + (right[near] >> TILE_BITS)
    codes, counts, found = [], [], 0
    for number in np.flatnonzero(np.bincount(tile, minlength=_DENSE_SIDE ** 2) >= side * side // FILLED).tolist():
        places = near[tile == number]
        cells = (left[places] & cell) << TILE_BITS | (right[places] & cell)
        dense = np.bincount(cells, minlength=side * side)
        met = np.flatnonzero(dense)
        address = np.zeros(len(dense), dtype=np.int64)
        address[met] = np.arange(found, found + len(met))
        at[places] = address[cells]
        row, column = number // _DENSE_SIDE << TILE_BITS, number % _DENSE_SIDE << TILE_BITS
        codes.append(((met >> TILE_BITS) + row) * width + (met & cell) + column)
        counts.append(dense[met])
        found += len(met)
    rest = np.flatnonzero(at < 0)
    sparse, place, times = np.unique(left[rest] * width + right[rest], return_inverse=True, return_counts=True)
    at[rest] = place + found
    return np.concatenate([*codes, sparse]), np.concatenate([*counts, times]), at


def _longer(phrases: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases continued by words."""
    return mix(phrases * np.uint64(3) ^ words)


def _passes(sieve: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Which hashes the sieve lets pass."""
    bits = (codes >> np.uint64(64 - SIEVE_BITS)).astype(np.int64)
    return (sieve[bits >> 3] >> (bits & 7).astype(np.uint8) & 1).astype(bool)


def count_phrases(numbers: np.ndarray, words: list[bytes], lengths: range, sieve: np.ndarray,
                  longest_sieved: int, spelled: bool) -> Iterator[tuple[int, pa.Array | None, np.ndarray, np.ndarray]]:
    """(length, phrases, their hashes, counts) for each of ``lengths``.

    ``numbers`` are positions in ``words``; number 0 ends a phrase. Phrases of
    up to ``longest_sieved`` words that the sieve holds back are left out, and
    so are longer ones that begin or end with one. Phrases are None unless
    ``spelled``.
    """
    spoken = numbers > 0
    order, ranks = by_frequency(numbers[spoken] - 1, len(words) - 1)
    table = pa.array(words, pa.binary()).take(pa.array(order + 1)) if spelled else None
    word_codes = word_hashes(b" ".join(words[1:]))[order]
    word_at = np.zeros(len(numbers) + 1, dtype=np.int64)
    word_at[:-1][spoken] = ranks
    # Every phrase stands at the place of its last word.
    phrases, codes, places, at = table, word_codes, np.flatnonzero(spoken), ranks
    counts = np.bincount(ranks, minlength=len(order))
    for length in range(1, lengths.stop):
        if length > 1:
            goes_on = passed[places + 1]
            places, at = places[goes_on] + 1, at[goes_on]
            pairs, counts, at = count_pairs(at, word_at[places], len(order))
            first, last = pairs // len(order), pairs % len(order)
            codes = _longer(codes[first], word_codes[last])
            if spelled:
                phrases = pc.binary_join_element_wise(phrases.take(pa.array(first)), table.take(pa.array(last)),
                                                      pa.scalar(b" ", pa.binary()))
        kept = _passes(sieve, codes) if length <= longest_sieved else np.ones(len(codes), dtype=bool)
        if length in lengths:
            yield length, phrases.filter(pa.array(kept)) if spelled else None, codes[kept], counts[kept]
        places, at = places[kept[at]], at[kept[at]]
        passed = np.zeros(len(word_at), dtype=bool)
        passed[places] = True
        order_now, at = by_frequency(at, len(codes))
        codes = codes[order_now]
        phrases = phrases.take(pa.array(order_now)) if spelled else None


class _Stretch:
    """Words of one language that wait to be counted."""

    def __init__(self) -> None:
        self.known: dict[bytes, int] = {_STOP: 0}
        self.parts: list[np.ndarray] = []
        self.size = 0

    def add(self, words: list[bytes]) -> None:
        words.append(_STOP)
        for word in set(words).difference(self.known):
            self.known[word] = len(self.known)
        self.parts.append(np.fromiter(map(self.known.__getitem__, words), dtype=np.int32, count=len(words)))
        self.size += len(words)


def _in_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, list[bytes]]]:
    """(language, numbered words, words) of stretches of bounded size that make up all texts of a task."""
    waiting: dict[str, _Stretch] = {}
    total = 0

    def taken(lang: str) -> Iterator[tuple[str, np.ndarray, list[bytes]]]:
        stretch = waiting.pop(lang)
        if len(stretch.known) > 1:
            yield lang, np.concatenate(stretch.parts), list(stretch.known)

    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"].cast("binary")):
            stretch = waiting.setdefault(lang.as_py(), _Stretch())
            total -= stretch.size
            stretch.add(words_and_stops(text.as_py() or b""))
            total += stretch.size
            if total >= STRETCH:
                largest = max(waiting, key=lambda name: waiting[name].size)
                total -= waiting[largest].size
                yield from taken(largest)
    for lang in list(waiting):
        yield from taken(lang)


def pack(codes: np.ndarray, counts: np.ndarray) -> bytes:
    """Sorted hashes and their counts, laid out so that the shuffle compresses them to about three bytes each."""
    steps = np.diff(codes, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8)
    return steps.T.tobytes() + counts.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    planes = np.frombuffer(packed, dtype=np.uint8).reshape(12, -1)
    return (np.cumsum(np.ascontiguousarray(planes[:8].T).view(np.uint64).ravel(), dtype=np.uint64),
            np.ascontiguousarray(planes[8:].T).view("<u4").ravel())


def _frequent(docs: DataFrame, lengths: range, sieve: np.ndarray, min_count: int, buckets: int) -> np.ndarray:
    """A sieve that lets phrases of ``lengths`` pass if their hashes occur ``min_count`` times.

    ``sieve`` lets the frequent shorter ones pass. Hashes travel sorted, in one
    string per stretch and bucket, and are added up bucket by bucket."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, numbers, words in _in_stretches(batches):
            found = list(count_phrases(numbers, words, lengths, sieve, lengths.start - 1, False))
            codes = np.concatenate([codes for _, _, codes, _ in found]) >> np.uint64(64 - CODE_BITS)
            order = np.argsort(codes)
            codes, counts = codes[order], np.concatenate([counts for *_, counts in found])[order]
            bucket = (codes * np.uint64(buckets) >> np.uint64(CODE_BITS)).astype(np.int64)
            starts = np.flatnonzero(np.diff(bucket, prepend=-1))
            yield pa.RecordBatch.from_arrays([pa.array(bucket[starts]), pa.array(
                [pack(codes[i:j], counts[i:j]) for i, j in zip(starts, [*starts[1:], len(codes)])], pa.binary())],
                names=["bucket", "packed"])

    def added_up(table: pa.Table) -> pa.Table:
        codes, counts = (np.concatenate(column) for column in zip(*map(unpack, table["packed"].to_pylist())))
        order = np.argsort(codes)
        codes = codes[order]
        starts = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1])))
        often = np.add.reduceat(counts[order], starts, dtype=np.int64) >= min_count
        return pa.table({"bit": pa.array(np.unique(codes[starts[often]] >> np.uint64(CODE_BITS - SIEVE_BITS)), pa.int64())})

    @F.arrow_udf("binary")
    def block_of(column: pa.Array) -> pa.Array:
        blocks = []
        for own in column.to_pylist():
            block = np.zeros(1 << _BLOCK_BITS, dtype=bool)
            block[own] = True
            blocks.append(np.packbits(block, bitorder="little").tobytes())
        return pa.array(blocks, pa.binary())

    bits = docs.mapInArrow(hashed, "bucket long, packed binary").groupBy("bucket").applyInArrow(added_up, "bit long")
    blocks = bits.groupBy(F.shiftright("bit", _BLOCK_BITS).alias("block")).agg(
        F.collect_set(F.col("bit").bitwiseAND((1 << _BLOCK_BITS) - 1)).alias("bits"))
    found = np.zeros((1 << SIEVE_BITS - _BLOCK_BITS, 1 << _BLOCK_BITS - 3), dtype=np.uint8)
    for row in blocks.select("block", block_of("bits").alias("bits")).collect():  # at most 2**SIEVE_BITS bits in all
        found[row["block"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return found.reshape(-1)


def phrase_counts(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> DataFrame:
    """(lang, length, phrase, n) of all phrases of up to ``max_words`` words with ``min_count`` places.

    ``docs`` has (lang, text). An empty phrase of length 0 stands for all words
    of a language. The result is a written table.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sieve = np.zeros(1 << SIEVE_BITS - 3, dtype=np.uint8)
    for lengths in [range(1, 3), *(range(length, length + 1) for length in range(3, max_words + 1))]:
        sieve |= _frequent(docs, lengths, sieve, min_count, size // BUCKET_BYTES + 1)

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(lang: str, length: int, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(counts)), pa.repeat(pa.scalar(length, pa.int32()), len(counts)), phrases,
                 pa.array(counts, pa.int64())], names=["lang", "length", "phrase", "n"])

        for lang, numbers, words in _in_stretches(batches):
            yield rows(lang, 0, pa.array([b""]), np.array([np.count_nonzero(numbers)]))
            for length, phrases, _, counts in count_phrases(numbers, words, range(1, max_words + 1), sieve, max_words, True):
                yield rows(lang, length, phrases, counts)

    found = docs.mapInArrow(spelled, "lang string, length int, phrase binary, n long")
    found = found.groupBy("lang", "length", "phrase").agg(F.sum("n").alias("n"))
    return staged(found.filter((F.col("length") == 0) | (F.col("n") >= min_count))
                  .withColumn("phrase", F.col("phrase").cast("string")), "phrases")


def _with_counts(parts: DataFrame, counts: DataFrame) -> DataFrame:
    """``parts`` with the number ``f`` of places of each ``part``."""
    known = counts.select("lang", F.col("phrase").alias("part"), F.col("n").alias("f"))
    frequent = known.filter(F.length("part") <= FREQUENT_LENGTH).orderBy(F.desc("f"), "lang", "part").limit(FREQUENT)
    looked_up = parts.join(F.broadcast(frequent), ["lang", "part"], "left")
    return looked_up.filter("f is not null").unionByName(
        looked_up.filter("f is null").drop("f").join(known, ["lang", "part"]))


def _span(start, length):
    return F.array_join(F.slice("w", start, length), " ")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", max_words: int = MAX_WORDS,
                 min_count: int = MIN_COUNT, keep: int = KEEP) -> DataFrame:
    """The best ``keep`` phrases of two to ``max_words`` words in each language.

    Phrases end at punctuation and line breaks. One that occurs ``a`` times,
    among ``n`` words in all, is cut where its two parts, met ``l`` and ``r``
    times, make the least of it: ``score = floor(1000000 * a * a / (l * r))``,
    the first such cut counting. Phrases with fewer than ``min_count`` places
    are left out, as are those that stand inside one longer phrase at half of
    their places or more.

    Returns (lang, rank, phrase, a, l, r, n, score); ties in score go to the
    more frequent phrase, then to the smaller text. Null and empty texts have
    no words, null languages count as ``und``, repeated rows count each time
    and other columns are ignored. Counts are exact up to 14 digits.
    """
    rows = docs.select(F.coalesce(F.col(lang_col), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text_col).alias("text"))
    counts = phrase_counts(rows, max_words, min_count)
    totals = counts.filter("length = 0").select("lang", F.col("n").alias("n"))
    counts = counts.filter("length > 0")
    phrases = counts.filter("length > 1").select("lang", "length", "phrase", F.col("n").alias("a"),
                                                 F.split("phrase", " ").alias("w"))
    # Every shorter phrase inside a longer one, with the largest count of a longer one around it.
    inner = phrases.filter("length > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("length") - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("length") - F.col("size") + 1)))
    around = inner.groupBy("lang", _span(F.col("start"), F.col("size")).alias("phrase")).agg(F.max("a").alias("around"))
    own = phrases.join(around, ["lang", "phrase"], "left").filter(
        F.coalesce(F.col("around"), F.lit(0)) * 100 < F.col("a") * ABSORBED)

    cuts = own.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
    parts = cuts.select("lang", "phrase", "a", "cut", F.explode(F.array(
        F.struct(F.lit(True).alias("first"), _span(F.lit(1), F.col("cut")).alias("part")),
        F.struct(F.lit(False).alias("first"), _span(F.col("cut") + 1, F.col("length") - F.col("cut")).alias("part")),
    )).alias("side")).select("lang", "phrase", "a", "cut", "side.*")
    scored = _with_counts(parts, counts).groupBy("lang", "phrase", "a", "cut").agg(
        F.max(F.when(F.col("first"), F.col("f"))).alias("l"), F.max(F.when(~F.col("first"), F.col("f"))).alias("r"))
    exact = {name: f"cast({name} as decimal(14,0))" for name in ("a", "l", "r")}
    scored = scored.withColumn("score", F.expr(
        f"({exact['a']} * {exact['a']} * cast(1000000 as decimal(7,0))) div ({exact['l']} * {exact['r']})"))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    best = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    return (lowest.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= keep)
            .join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score"))
