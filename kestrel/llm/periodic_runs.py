"""Find stretches of text that repeat with a fixed period, as word loops do.

Words are appended in order of the text. Whenever a block of 2**k words, or one
shifted by half its length, is complete, a catcher waits for it to come again
within its own length: each further word completes a new suffix of 2**k words,
and equal hashes mean that the block has returned. A block that returns after at
most its length makes a square, two equal halves side by side. Squares are
followed word by word to both sides and merge into maximal runs.

All texts of a batch are compared together, one array operation for the
catchers of one size. Blocks of up to a quarter of a text suffice, because only
runs of four periods or more count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from kestrel.llm.words import binary_values, mix

#: Least length of a run, in words and in periods.
MIN_WORDS, MIN_PERIODS = 6, 4
#: Words of short texts that are compared together.
TOGETHER = 1 << 19
#: Catchers times words that one array operation compares.
_CELLS = 1 << 22

Run = tuple[int, int, int]  # start, length, period


def squares(words: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """(places, periods, block length) of squares, smallest blocks first.

    ``words`` holds numbered words of several texts, longest text first,
    ``lengths`` their numbers of words. Each place starts a block that comes
    again after ``period`` words and not before, with the block longer than half
    of ``period`` at least.
    """
    ends = np.cumsum(lengths)
    # The hash of each suffix of ``block`` words, at the place where the suffix begins.
    hashes, block = mix(words.astype(np.uint64) + np.uint64(1)), 1
    while True:
        # Only texts that can hold the shortest run of this size are left.
        texts = int(np.searchsorted(-lengths, -MIN_PERIODS * (block // 2 + 1), side="right"))
        if not texts:
            return
        hashes = hashes[:ends[texts - 1]]
        step, many = max(1, block // 2), max(1, _CELLS // block)
        following = np.lib.stride_tricks.sliding_window_view(
            np.concatenate((hashes[1:], np.zeros(block, dtype=np.uint64))), block)[::step]
        waiting = hashes[::step]
        for begin in range(0, len(waiting), many):
            again = following[begin:begin + many] == waiting[begin:begin + many, None]
            period = again.argmax(axis=1) + 1
            caught = np.flatnonzero(again[np.arange(len(again)), period - 1] & (period > block // 2))
            yield (begin + caught) * step, period[caught], block
        if len(hashes) <= block:
            return
        hashes = mix(hashes[:-block] * np.uint64(0x9E3779B97F4A7C15) ^ hashes[block:])
        block *= 2


def _reach(words: np.ndarray, place: int, period: int, limit: int, way: int) -> int:
    """How many words from ``place`` on, in direction ``way``, equal the ones a period earlier; stops at ``limit``."""
    done, step = 0, 16
    while done < limit:
        size = min(step, limit - done)
        low = place + done if way > 0 else place - done - size + 1
        same = words[low:low + size] == words[low - period:low - period + size]
        if way < 0:
            same = same[::-1]
        if not same.all():
            return done + int(same.argmin())
        done += size
        step *= 2
    return done


def find_runs(texts: list[np.ndarray]) -> list[list[Run]]:
    """Runs of each text, given as numbered words, by start and period.

    A run is a stretch with smallest period q that no neighbouring word
    continues, of at least ``MIN_WORDS`` words and ``MIN_PERIODS`` periods.
    """
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    lengths = np.array([len(texts[i]) for i in order], dtype=np.int64)
    runs: list[list[Run]] = [[] for _ in texts]
    if not lengths.sum():
        return runs
    words = np.concatenate([texts[i] for i in order])
    starts = np.cumsum(lengths) - lengths
    last: dict[tuple[int, int], int] = {}
    for places, periods, block in squares(words, lengths):
        owners = np.searchsorted(starts, places, side="right") - 1
        for place, period, text in zip(places.tolist(), periods.tolist(), owners.tolist()):
            first, end = int(starts[text]), int(starts[text] + lengths[text])
            # The square belongs to a run found before if that reaches over it.
            if place + block + period > end or last.get((text, period), 0) >= place + block + period:
                continue
            stop = place + period + _reach(words, place + period, period, end - place - period, 1)
            start = place - _reach(words, place + period - 1, period, place - first, -1)
            last[text, period] = max(stop, last.get((text, period), 0))
            if stop - start >= max(MIN_WORDS, MIN_PERIODS * period):
                runs[order[text]].append((start - first, stop - start, period))
    return [sorted(own, key=lambda run: (run[0], run[2])) for own in runs]


def _collapsed(words: list[bytes], runs: list[Run]) -> bytes:
    """The words joined by blanks, each run cut down to its first period."""
    if not runs:
        return b" ".join(words)
    edge = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        edge[start + period] += 1
        edge[start + length] -= 1
    return b" ".join(words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0).tolist())


def _numbered(texts: list[list[bytes]]) -> list[np.ndarray]:
    known = {word: i for i, word in enumerate(set().union(*texts))}
    return [np.fromiter(map(known.__getitem__, words), dtype=np.int64, count=len(words)) for words in texts]


def _strongest(runs: list[Run]) -> Run | None:
    """The run with most periods, ties going to the smallest start, then period."""
    best = None
    for run in runs:
        if best is None or run[1] * best[2] > best[1] * run[2]:
            best = run
    return best


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_FOUND = pa.struct([("runs", pa.list_(_RUN)), ("strongest", _RUN), ("text", pa.string())])


def _as_struct(run: Run | None) -> dict[str, int] | None:
    return run and dict(zip(("start", "length", "period"), run))


def _described(texts: list[list[bytes]]) -> Iterator[dict]:
    for words, runs in zip(texts, find_runs(_numbered(texts))):
        yield {"runs": [_as_struct(run) for run in runs], "strongest": _as_struct(_strongest(runs)),
               "text": _collapsed(words, runs).decode("utf-8", "replace")}


def periodic_runs(text: str | Column) -> Column:
    """struct<runs, strongest, text> of a text column.

    ``runs`` holds (start, length, period) of all periodic runs by start and
    period, counted in words from 0; ``strongest`` is the one with most
    periods, or null. ``text`` is the words joined by blanks, of which each run
    keeps its first period only. Null and empty texts have no runs and an empty
    text.
    """
    run = "struct<start: long, length: long, period: long>"

    @F.arrow_udf(f"struct<runs: array<{run}>, strongest: {run}, text: string>")
    def of(column: pa.Array) -> pa.Array:
        rows, waiting, size = [], [], 0
        for data in binary_values(column):
            waiting.append(data.split())
            size += len(waiting[-1])
            if size >= TOGETHER:
                rows.extend(_described(waiting))
                waiting, size = [], 0
        rows.extend(_described(waiting))
        return pa.array(rows, _FOUND)

    return of(text)
