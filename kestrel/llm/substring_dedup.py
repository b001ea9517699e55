"""Remove passages that an earlier document already has.

A window is a run of ``window`` consecutive words. Every word covered by a
window that also starts in a document with a smaller id is removed.

Comparing all windows would send each word many times. Instead each window is
filed under its minimiser, the smallest hash among its short shingles.
Neighbouring windows mostly share it and travel as one packed string to its
bucket, where the windows are sorted and compared word for word. Minimisers
that only one document has are left out before any text moves.

Very common passages put many documents under one minimiser. Their windows
are compared by 128-bit digests instead, whose smallest ids are combined in
every task before the shuffle, so no bucket grows with the number of copies.
The most frequent digests, at most ``FREQUENT`` by construction, are looked up
where the windows are; the others are joined.
"""

from __future__ import annotations

import hashlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.frames import staged
from kestrel.llm.words import binary_values, mix, shingle_hashes, sliding_min, word_hashes

WINDOW = 50
MINIMISER_WORDS = 8
#: Runs of windows under one minimiser from which on digests are compared.
COMMON_RUNS = 2000
#: Most minimisers that count as common: with more runs in all, it takes more of them.
MOST_COMMON = 1_000_000
#: Most digests that are sent to every executor.
FREQUENT = 100_000
#: Runs of windows that are sorted together.
BUCKET_RUNS = 2000
_CHUNK_WORDS = 1 << 20

_RUNS = "array<struct<minimiser: long, start: int, windows: int>>"


def window_runs(data: bytes, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(minimiser, first window, number of windows) of each run of windows with one minimiser."""
    size = min(MINIMISER_WORDS, window)
    words = word_hashes(data)
    minimisers, starts = [], []
    total = max(0, len(words) - window + 1)
    for begin in range(0, total, _CHUNK_WORDS):
        shingles = shingle_hashes(words[begin:begin + _CHUNK_WORDS + window - 1], size)
        place = np.arange(len(shingles), dtype=np.uint64)
        # The low bits hold the place, so the minimum names the leftmost smallest shingle.
        low = sliding_min((mix(shingles) & ~np.uint64(0x1FFFFF)) | place, window - size + 1) & np.uint64(0x1FFFFF)
        change = np.flatnonzero(np.concatenate(([True], low[1:] != low[:-1])))
        minimisers.append(shingles[low[change].astype(np.int64)])
        starts.append(change + begin)
    if not starts:
        return np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0, np.int32)
    start = np.concatenate(starts)
    return (np.concatenate(minimisers).view(np.int64), start.astype(np.int32),
            np.diff(np.append(start, total)).astype(np.int32))


def _runs_of(window: int):
    @F.arrow_udf(_RUNS)
    def of(column: pa.Array) -> pa.Array:
        found = [window_runs(data, window) for data in binary_values(column)]
        offsets = np.concatenate(([0], np.cumsum([len(run[0]) for run in found]))).astype(np.int32)
        parts = [pa.array(np.concatenate([run[i] for run in found])) for i in range(3)]
        return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(
            parts, names=["minimiser", "start", "windows"]))

    return of


def _packed(window: int):
    """Each run of windows as the string of its words."""
    kind = pa.list_(pa.struct([("minimiser", pa.int64()), ("start", pa.int32()), ("packed", pa.binary())]))

    @F.arrow_udf("array<struct<minimiser: long, start: int, packed: binary>>")
    def of(texts: pa.Array, runs: pa.Array) -> pa.Array:
        rows = []
        for data, own in zip(binary_values(texts), runs.to_pylist()):
            words = data.split()
            rows.append([{"minimiser": run["minimiser"], "start": run["start"], "packed": b" ".join(
                words[run["start"]:run["start"] + run["windows"] + window - 1])} for run in own])
        return pa.array(rows, kind)

    return of


def _digests(window: int, common: np.ndarray):
    """The runs under common minimisers, with a digest of every window."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("digests", pa.list_(pa.binary()))]))

    @F.arrow_udf("array<struct<start: int, digests: array<binary>>>")
    def of(texts: pa.Array) -> pa.Array:
        rows = []
        for data in binary_values(texts):
            minimisers, starts, counts = window_runs(data, window)
            place = np.searchsorted(common, minimisers)
            place[place == len(common)] = 0
            mine = np.flatnonzero(common[place] == minimisers)
            words = data.split() if len(mine) else []
            rows.append([{"start": start, "digests": [
                hashlib.blake2b(b" ".join(words[at:at + window]), digest_size=16).digest()
                for at in range(start, start + count)]} for start, count in zip(starts[mine].tolist(), counts[mine].tolist())])
        return pa.array(rows, kind)

    return of


def _known_earlier(first: dict[bytes, int]):
    """Windows of a document whose digest a smaller id has."""
    @F.arrow_udf("array<int>")
    def of(ids: pa.Array, runs: pa.Array) -> pa.Array:
        return pa.array([[run["start"] + i for run in own for i, digest in enumerate(run["digests"])
                          if first.get(digest, key) < key] for key, own in zip(ids.to_pylist(), runs.to_pylist())],
                        pa.list_(pa.int32()))

    return of


def _repeats_of_common(rows: DataFrame, common: np.ndarray, window: int) -> DataFrame:
    """(row_key, starts) of repeated windows under common minimisers."""
    docs = staged(rows.select("id", "row_key", _digests(window, common)("text").alias("runs")), "windows-common")
    docs = docs.filter(F.size("runs") > 0)
    # Copies often lie together; dealt out evenly, no task unfolds more than its share.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    windows = (docs.repartition(tasks).select("id", "row_key", F.explode("runs").alias("run"))
               .select("id", "row_key", "run.start", F.posexplode("run.digests").alias("place", "digest")))
    first = staged(windows.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1"),
                   "windows-first")
    often = (first.agg(F.sum("n")).first()[0] or 0) // FREQUENT
    frequent = {bytes(row["digest"]): row["first"] for row in first.filter(F.col("n") > often).collect()}
    looked_up = docs.select("row_key", _known_earlier(frequent)("id", "runs").alias("starts"))
    joined = windows.join(first.filter(F.col("n") <= often), "digest").filter("id > first").groupBy("row_key").agg(
        F.collect_set(F.col("start") + F.col("place")).alias("starts"))
    return looked_up.unionByName(joined)


def repeated_windows(ids: list[int], packed: list[bytes], window: int) -> list[tuple[int, int]]:
    """(row, window) of all windows that a row with a smaller id has too."""
    entries = []
    for row, (own, text) in enumerate(zip(ids, packed)):
        ends = list(accumulate(len(word) + 1 for word in text.split(b" ")))
        starts = [0, *ends]
        entries += [(text[starts[i]:end - 1], own, row, i) for i, end in enumerate(ends[window - 1:])]
    entries.sort()
    found, last, smallest = [], None, None
    for text, own, row, place in entries:
        if text != last:
            last, smallest = text, own
        elif own > smallest:
            found.append((row, place))
    return found


def _compare(window: int):
    def of(table: pa.Table) -> pa.Table:
        starts, keys = table["start"].to_pylist(), table["row_key"].to_pylist()
        found = repeated_windows(table["id"].to_pylist(), table["packed"].to_pylist(), window)
        return pa.table({"row_key": pa.array([keys[row] for row, _ in found], pa.int64()),
                         "start": pa.array([starts[row] + place for row, place in found], pa.int32())})

    return of


def _cut(window: int):
    kind = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())])

    @F.arrow_udf("struct<n_words: long, n_removed: long, text: string>")
    def of(texts: pa.Array, starts: pa.Array) -> pa.Array:
        rows = []
        for data, own in zip(binary_values(texts), starts.to_pylist()):
            words = data.split()
            edge = np.zeros(len(words) + 1, dtype=np.int32)
            if own:
                np.add.at(edge, own, 1)
                np.add.at(edge, np.array(own) + window, -1)
            kept = [word for word, gone in zip(words, np.cumsum(edge[:-1]).tolist()) if not gone] if own else words
            rows.append({"n_words": len(words), "n_removed": len(words) - len(kept),
                         "text": b" ".join(kept).decode("utf-8", "replace")})
        return pa.array(rows, kind)

    return of


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Every document without the passages that smaller ids have.

    One row per input row: the id, ``n_words``, ``n_removed`` and ``text``, the
    words left, joined by blanks. Null texts have no words. Rows with null ids
    keep all words and are no source for others. Rows with equal ids don't
    remove each other's words. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.xxhash64(F.col(id_col), F.col(text_col)).alias("row_key"))
    runs = staged(rows.filter("id is not null").select("row_key", F.explode(_runs_of(window)("text")).alias("run"))
                  .select("row_key", "run.*"), "window-runs")
    shared = staged(runs.groupBy("minimiser").agg(F.min("row_key").alias("lo"), F.max("row_key").alias("hi"),
                                                  F.count("*").alias("n")).filter("lo < hi").select("minimiser", "n"),
                    "window-runs-shared")
    bound = max(COMMON_RUNS, (shared.agg(F.sum("n")).first()[0] or 0) // MOST_COMMON)
    common = np.array(sorted(row[0] for row in shared.filter(F.col("n") > bound).select("minimiser").collect()), np.int64)
    wanted = staged(runs.join(shared.filter(F.col("n") <= bound), "minimiser").groupBy("row_key").agg(
        F.collect_set(F.struct("minimiser", "start", "windows")).alias("runs"), F.count("*").alias("n")), "window-runs-wanted")
    buckets = (wanted.agg(F.sum("n")).first()[0] or 0) // BUCKET_RUNS + 1
    packed = (rows.join(wanted, "row_key").select("id", "row_key", F.explode(_packed(window)("text", "runs")).alias("run"))
              .select("id", "row_key", "run.start", "run.packed", F.pmod("run.minimiser", F.lit(buckets)).alias("bucket")))
    removed = packed.groupBy("bucket").applyInArrow(_compare(window), "row_key long, start int").groupBy("row_key").agg(
        F.collect_set("start").alias("starts"))
    if len(common):
        removed = removed.unionByName(_repeats_of_common(rows.filter("id is not null"), common, window)).groupBy(
            "row_key").agg(F.array_distinct(F.flatten(F.collect_list("starts"))).alias("starts"))
    # One plan to the end, so the texts are shuffled by row_key once for both joins.
    return (rows.join(removed, "row_key", "left").select("id", _cut(window)("text", "starts").alias("cut"))
            .select(F.col("id").alias(id_col), "cut.*"))
