"""Sketches of what the vertices of a graph reach, kept and merged block by block.

A sketch (HyperLogLog) tells how many different vertices it has seen to about
3 %, whatever their number. Those of one block are the rows of a matrix. Of each round
only the gains are kept and only registers that rose are passed on, merged for each
vertex they go to, so a round costs as much as it finds out.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Tasks get these functions by value, so executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Sketches of 2**SKETCH_BITS registers are off by about 3 %.
SKETCH_BITS = 10
#: Links followed at a time, which bounds the memory of a task.
LINKS_AT_ONCE = 8192

#: What a block keeps of each round; its vertices and links come with the first.
BLOCK_SCHEMA = "block int, depth int, ids binary, links binary, gains binary, moved bigint, pairs double"
NEWS_SCHEMA = "block int, ids binary, registers binary"

#: A link passes on what the vertex at place ``of`` of its own block reaches to ``into``, a vertex of block ``to``.
_LINK = np.dtype([("to", np.int32), ("into", np.int64), ("of", np.int32)])


def _packed(registers: np.ndarray) -> bytes:
    return pa.compress(np.ascontiguousarray(registers), codec="zstd", asbytes=True)


def _unpacked(data: bytes, count: int) -> np.ndarray:
    size = count << SKETCH_BITS
    return np.frombuffer(pa.decompress(data, size, codec="zstd", asbytes=True), np.uint8).reshape(count, -1)


def _reached(registers: np.ndarray) -> float:
    """The numbers of vertices that the sketches have seen, added up (Ertl's estimator)."""
    size, total = 1 << SKETCH_BITS, 0.0
    weights = np.ldexp(np.float32(1), -np.arange(64))
    weights[0] = 0
    for start in range(0, len(registers), 1024):
        some = registers[start:start + 1024]
        empty = (some == 0).mean(axis=1)
        # Empty registers count as the values they would have had below the first.
        below, power, scale = empty.copy(), empty.copy(), 1.0
        while power.max() > 1e-12:
            power, scale = power * power, 2 * scale
            below += power * scale / 2
        total += float((size * size / (2 * np.log(2)) / (weights[some].sum(axis=1, dtype=float) + size * below)).sum())
    return total


def _row(block: int, depth: int, gains: np.ndarray, now: np.ndarray, ids: bytes | None = None,
         links: bytes | None = None) -> pa.Table:
    types = {"block": pa.int32(), "depth": pa.int32(), "ids": pa.binary(), "links": pa.binary(), "gains": pa.binary(),
             "moved": pa.int64(), "pairs": pa.float64()}
    values = (block, depth, ids, links, _packed(gains), int(gains.any(axis=1).sum()), _reached(now))
    return pa.table({name: pa.array([value], kind) for (name, kind), value in zip(types.items(), values)})


def first_sketches(key: tuple, vertices: pa.Table, links: pa.Table) -> pa.Table:
    """The start of a block: every vertex has seen itself. ``vertices`` has (id, hash), ``links`` (of, into, to)."""
    order = np.argsort(vertices["id"].to_numpy())
    ids, hashes = vertices["id"].to_numpy()[order], vertices["hash"].to_numpy()[order].view(np.uint64)
    now = np.zeros((len(ids), 1 << SKETCH_BITS), np.uint8)
    # One more than the number of leading zeros.
    length = np.frexp((hashes >> np.uint64(SKETCH_BITS)).astype(float))[1]
    now[np.arange(len(ids)), hashes & np.uint64((1 << SKETCH_BITS) - 1)] = 65 - SKETCH_BITS - length
    kept = np.empty(len(links), _LINK)
    kept["to"], kept["into"] = links["to"].to_numpy(), links["into"].to_numpy()
    kept["of"] = np.searchsorted(ids, links["of"].to_numpy())
    kept = kept[np.lexsort((kept["into"], kept["to"]))]
    return _row(key[0].as_py(), 0, now, now, ids.tobytes(), kept.tobytes())


def _block(rounds: pa.Table) -> tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Last round, ids, links, and the registers now and before that round."""
    rows = sorted(rounds.to_pylist(), key=lambda row: row["depth"])
    ids, links = np.frombuffer(rows[0]["ids"], np.int64), np.frombuffer(rows[0]["links"], _LINK)
    now = before = np.zeros((len(ids), 1 << SKETCH_BITS), np.uint8)
    for row in rows:
        before, now = now, now + _unpacked(row["gains"], len(ids))
    return rows[-1]["depth"], ids, links, now, before


def _merged(registers: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The greatest registers of each stretch of rows; much faster than ``np.maximum.reduceat`` on whole rows."""
    return np.stack([some.max(axis=0) for some in np.split(registers, firsts[1:])])


def _news(links: np.ndarray, now: np.ndarray, before: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Block, vertices and the registers that rose for them in the last round, the others 0."""
    links = links[(now != before).any(axis=1)[links["of"]]]
    if not len(links):
        return
    firsts = np.flatnonzero(np.diff(links["into"], prepend=links["into"][0] - 1))
    cuts = np.flatnonzero(np.diff(links["to"][firsts]) | np.diff(firsts // LINKS_AT_ONCE)) + 1
    ends = [*firsts[cuts], len(links)]
    for part, end in zip(np.split(firsts, cuts), ends):
        own = links["of"][part[0]:end]
        risen = _merged(now[own], part - part[0])
        risen[risen == _merged(before[own], part - part[0])] = 0
        some = risen.any(axis=1)
        if some.any():
            yield int(links["to"][part[0]]), links["into"][part[some]], risen[some]


def news_for_others(key: tuple, rounds: pa.Table) -> pa.Table:
    """What the last round of a block brings to the vertices of other blocks."""
    _, _, links, now, before = _block(rounds)
    found = [(to, into.tobytes(), _packed(risen)) for to, into, risen in _news(links[links["to"] != key[0].as_py()], now, before)]
    columns = zip(*found) if found else ([], [], [])
    return pa.table([pa.array(column, kind) for column, kind in zip(columns, (pa.int32(), pa.binary(), pa.binary()))],
                    names=["block", "ids", "registers"])


def next_sketches(key: tuple, rounds: pa.Table, news: pa.Table) -> pa.Table:
    """The next round of a block, from its own last one and the news of others."""
    depth, ids, links, now, before = _block(rounds)
    block, found = key[0].as_py(), now.copy()
    for _, into, risen in _news(links[links["to"] == block], now, before):
        places = np.searchsorted(ids, into)
        found[places] = np.maximum(found[places], risen)
    for into, registers in zip(news["ids"], news["registers"]):
        places = np.searchsorted(ids, np.frombuffer(into.as_py(), np.int64))
        found[places] = np.maximum(found[places], _unpacked(registers.as_py(), len(places)))
    return _row(block, depth + 1, found - now, found)
