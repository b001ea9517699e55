"""Find benchmark items inside documents by MinHash containment search.

An item is found in a document if the document has at least ``threshold`` of
the item's shingles (runs of five words). Documents may be thousands of times
longer than items, so signatures of whole documents would hide them. Instead
each item is sketched by its smallest shingle hashes and those are looked up
among all shingles of a document.

Items are partitioned by size, and each partition has its own sketch length:
more hashes than an item of that size may miss. An item that reaches the
threshold therefore always shows some of its hashes, and none is overlooked.
Whatever shows enough of them is compared shingle by shingle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.frames import staged
from kestrel.llm.words import shingle_hashes, word_hashes

SHINGLE_WORDS = 5
THRESHOLD = 0.8
#: Hashes that an item reaching the threshold is certain to show.
SURE_HASHES = 3
#: Characters of benchmark text that are looked up in one go.
BLOCK_CHARS = 5_000_000

_PUNCTUATION = bytes.maketrans(bytes(c for c in range(128) if not chr(c).isalnum()),
                               b" " * sum(not chr(c).isalnum() for c in range(128)))
_FILTER_BITS = 22


def plain_words(text: str | None) -> bytes:
    """Lower-cased text with ASCII punctuation turned into blanks."""
    return (text or "").lower().encode("utf-8", "replace").translate(_PUNCTUATION)


def _shingles(data: bytes, size: int) -> set[bytes]:
    words = data.split()
    return {b" ".join(words[i:i + size]) for i in range(len(words) - size + 1)}


@dataclass
class Sketches:
    """Sketches of items whose shingles have one length."""

    size: int
    hashes: np.ndarray
    owners: np.ndarray
    needed: list[int]
    shingles: list[set[bytes]]
    ids: list
    present: np.ndarray = field(init=False)

    def __post_init__(self):
        self.present = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.present[self.hashes >> np.uint64(64 - _FILTER_BITS)] = True

    def search(self, data: bytes, words: np.ndarray, threshold: float):
        """(item id, containment) of every item found in one document."""
        hashes = shingle_hashes(words, self.size)
        hashes = np.unique(hashes[self.present[hashes >> np.uint64(64 - _FILTER_BITS)]])
        first, last = np.searchsorted(self.hashes, hashes), np.searchsorted(self.hashes, hashes, side="right")
        shown = Counter(int(owner) for a, b in zip(first, last) for owner in self.owners[a:b])
        candidates = [item for item, count in sorted(shown.items()) if count >= self.needed[item]]
        if candidates:
            own = _shingles(data, self.size)
            for item in candidates:
                share = len(self.shingles[item] & own) / len(self.shingles[item])
                if share >= threshold:
                    yield self.ids[item], share


def sketch_items(items: list[tuple], threshold: float = THRESHOLD, size: int = SHINGLE_WORDS) -> list[Sketches]:
    """Sketches of (id, text) items. An item shorter than a shingle is one shingle of its own length."""
    by_size: dict[int, list] = {}
    for key, text in items:
        data = plain_words(text)
        if n := len(data.split()):
            by_size.setdefault(min(n, size), []).append((key, data))
    found = []
    for length, group in sorted(by_size.items()):
        hashes, owners, needed, shingles = [], [], [], []
        for number, (_, data) in enumerate(group):
            own = np.unique(shingle_hashes(word_hashes(data), length))
            largest = (1 << len(own).bit_length()) - 1  # of the items in this size partition
            sketch = own[: int(largest * (1 - threshold)) + SURE_HASHES]
            hashes.append(sketch)
            owners.append(np.full(len(sketch), number))
            needed.append(max(1, len(sketch) - int(len(own) * (1 - threshold) + 1e-9)))
            shingles.append(_shingles(data, length))
        joined, owner = np.concatenate(hashes), np.concatenate(owners)
        order = np.argsort(joined, kind="stable")
        found.append(Sketches(length, joined[order], owner[order], needed, shingles, [key for key, _ in group]))
    return found


def _blocks(benchmark: DataFrame, item_col: str, item_text_col: str, threshold: float) -> Iterator[tuple[list[Sketches], bool]]:
    """(sketches, whether others follow) of blocks of items, of which only one is held at a time."""
    items = benchmark.select(F.col(item_col).cast("long").alias("id"), F.col(item_text_col).alias("text"))
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS + 1
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        yield sketch_items(sorted(map(tuple, rows), key=str), threshold), block + 1 < blocks


def _search(sketches: list[Sketches], threshold: float):
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())]))

    @F.arrow_udf("array<struct<item_id: long, containment: double>>")
    def of(column: pa.Array) -> pa.Array:
        rows = []
        for value in column.to_pylist():
            data = plain_words(value)
            words = word_hashes(data)
            rows.append([{"item_id": item, "containment": share} for part in sketches
                         for item, share in part.search(data, words, threshold)])
        return pa.array(rows, kind)

    return of


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           item_col: str = "item_id", item_text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """One row per document and benchmark item that it contains: the id, item_id and containment.

    Clean documents have no row. Words are compared without case and ASCII
    punctuation. Null or blank items are in no text, null or blank texts
    contain nothing, repeated items are all reported, as are rows with null
    ids; other columns are ignored. A large benchmark is looked up in blocks,
    each of which is written before the next one is read.
    """
    found = None
    for sketches, more in _blocks(benchmark, item_col, item_text_col, threshold):
        own = docs.select(F.col(id_col), F.explode(_search(sketches, threshold)(F.col(text_col))).alias("found")).select(
            id_col, "found.item_id", "found.containment")
        own = staged(own, "benchmark") if more or found is not None else own
        found = own if found is None else found.unionByName(own)
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                      item_text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns; see ``contaminated_documents``."""
    for sketches, more in _blocks(benchmark, item_col, item_text_col, threshold):
        docs = docs.filter(F.size(_search(sketches, threshold)(F.col(text_col))) == 0)
        docs = staged(docs, "benchmark") if more else docs
    return docs
