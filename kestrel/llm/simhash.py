"""Near-duplicate documents by SimHash fingerprints.

Two documents are linked when their 64-bit fingerprints differ in at most
``max_bits`` bits. Links are found by meeting in the middle: each distinct
fingerprint emits every value within half that distance, and two linked
fingerprints share at least one such value. Copies collapse into one
fingerprint first, and a value is shared by no more fingerprints than its own
surroundings hold, so no group grows with the data.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.components import connected_components
from kestrel.llm.frames import staged
from kestrel.llm.words import binary_values

SEED = 42


def simhash(data: bytes, shingle_words: int) -> int:
    """The fingerprint of one UTF-8 text, as a signed 64-bit number."""
    words = data.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    starts = [0, *ends[:-1]]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b - 1], SEED) for a, b in zip(starts, ends[shingle_words - 1:] or ends[-1:])],
                      dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    over_half = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(over_half, bitorder="little").view("<i8")[0])


def fingerprint(text: str | Column, shingle_words: int = 3) -> Column:
    """SimHash of a text column over lower-cased (A-Z only) word shingles.

    Each shingle, repeats included, votes with its XXH64 hash; a bit is set
    if it is set in more than half of them. Texts shorter than a shingle
    count as one; null, empty and blank texts give 0.
    """
    @F.arrow_udf("long")
    def of(column: pa.Array) -> pa.Array:
        return pa.array([simhash(data, shingle_words) for data in binary_values(column)], pa.int64())

    return of(text)


def _flips(bits: int) -> list[int]:
    """Every 64-bit mask with at most ``bits`` ones, as signed numbers."""
    masks = [sum(1 << place for place in places) for n in range(bits + 1) for places in combinations(range(64), n)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def linked_fingerprints(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect all fingerprints within ``max_bits`` of each other.

    ``fingerprints`` has one column ``fingerprint`` of distinct values.
    Returns (u, v): every pair is within the distance, and any two
    fingerprints within it are connected, directly or through a third one.
    At each shared value the fingerprints nearby link to the smallest one
    instead of to each other.
    """
    near, far = max_bits // 2, max_bits - max_bits // 2
    variants = fingerprints.select(
        "fingerprint", F.explode(F.array(*[F.lit(mask).cast("long") for mask in _flips(far)])).alias("mask")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"))
    close = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("variant"))) <= near
    hub = F.min(F.when(close, F.col("fingerprint"))).over(Window.partitionBy("variant"))
    return (variants.withColumn("hub", hub).filter("hub <> fingerprint")
            .filter(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("hub"))) <= max_bits)
            .select(F.col("fingerprint").alias("u"), F.col("hub").alias("v")).distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """Fingerprint and component of every document.

    One row per input row: the id, ``fingerprint`` (16 lower-case hex digits)
    and ``component_id``, the smallest id that can be reached over links,
    the document's own included. Documents without words have fingerprint 0
    and are linked like any other. Rows with a null id are kept; they never
    name a component unless nothing else is in it. Other columns are ignored.
    """
    marked = staged(docs.select(F.col(id_col).alias("id"), fingerprint(text_col, shingle_words).alias("fingerprint")),
                    "simhash")
    component = _least_of_component(marked, "id", max_bits).withColumnRenamed("least", "component_id")
    return marked.join(component, "fingerprint").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def _least_of_component(marked: DataFrame, value: str, max_bits: int) -> DataFrame:
    """(fingerprint, least): the smallest ``value`` in the component of each fingerprint."""
    smallest = staged(marked.groupBy("fingerprint").agg(F.min(value).alias("least")), "simhash-distinct")
    roots = connected_components(linked_fingerprints(smallest.select("fingerprint"), max_bits))
    rooted = smallest.join(roots, smallest["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    component = rooted.groupBy("root").agg(F.min("least").alias("least"))
    return staged(rooted.drop("least").join(component, "root").select("fingerprint", "least"), "simhash-components")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                            max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate component: the one with the smallest id.

    Ids may be null or repeated. Rows without an id come last, and among rows
    with equal ids the text decides; of equal rows one stays.
    """
    row = "row_number"
    while row in docs.columns:
        row += "_"
    # Written once, as numbers given to rows change when they are computed again.
    rows = staged(docs.withColumn(row, F.monotonically_increasing_id()), "simhash-rows")
    order = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"),
                     F.xxhash64(text_col).alias("text"), F.col(row).alias("row"))
    marked = staged(rows.select(order.alias("place"), fingerprint(text_col, shingle_words).alias("fingerprint")), "simhash")
    kept = _least_of_component(marked, "place", max_bits)
    others = staged(marked.join(kept, "fingerprint").filter(F.col("place.row") != F.col("least.row"))
                    .select(F.col("place.row").alias(row)), "simhash-copies")
    return rows.join(others, row, "left_anti").select([f"`{name}`" for name in docs.columns])
