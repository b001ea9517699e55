"""Exact search for the largest inner products with a vector-approximation file.

The file holds, for every vector, the cell of a coarse grid that each
component lies in: one byte instead of a full number. Scanning it bounds every
inner product from both sides. Only vectors whose upper bound reaches the kth
largest lower bound can be among the best; their exact components are read in
the order of their bounds: the k most promising first, and then those that
could still beat the kth of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.frames import staged

#: Vectors per block of the approximation file, queries per block, and grid cells per component (one byte).
#: Components are cut off at this size, so that inner products fit into 38 digits.
LARGEST = 1 << 55
BLOCK = 4096
QUERY_BLOCK = 1024
CELLS = 256


def _bounds(k: int, low: int, width: int):
    """Candidates of each query of a block within a block of the file."""
    def scan(blocks):
        for block in blocks:
            for queries, query_ids, cells, ids in zip(block["queries"], block["query_ids"], block["cells"], block["ids"]):
                ids, query_ids = np.asarray(ids), np.asarray(query_ids)
                q = np.frombuffer(queries, dtype="<i8").reshape(len(query_ids), -1).astype(np.float64)
                middle = np.frombuffer(cells, dtype=np.uint8).reshape(len(ids), -1) * float(width) + low + (width - 1) / 2
                score = q @ middle.T
                score[query_ids[:, None] == ids[None, :]] = -np.inf
                slack = np.abs(q).sum(axis=1) * (width - 1) / 2
                # Rounding counts only where numbers are too large for a double.
                largest = np.abs(q) @ np.abs(middle).max(axis=0)
                slack += np.where(largest > 2.0 ** 52, largest * 1e-12, 0)
                kth = np.partition(score, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(q), -np.inf)
                row, column = np.nonzero((score + 2 * slack[:, None] >= kth[:, None]) & (score > -np.inf))
                yield pd.DataFrame({"query_id": query_ids[row], "vec_id": ids[column],
                                    "lower": score[row, column] - slack[row], "upper": score[row, column] + slack[row]})

    return scan


def _blocks(vectors: DataFrame, size: int, count: int, values: Column, names: tuple[str, str]) -> DataFrame:
    """Vectors of equal length packed into blocks of about ``size`` rows."""
    number = F.pmod(F.xxhash64("vec_id"), F.lit(count // size + 1)).cast("int")
    packed = vectors.groupBy(F.size("vector").alias("dims"), number.alias("number")).agg(
        F.collect_list(F.struct("vec_id", values.alias("bytes"))).alias("rows"))
    return packed.select("dims", "number", F.col("rows.vec_id").alias(names[0]),
                         F.unhex(F.array_join(F.transform("rows.bytes", lambda b: F.hex(b)), "")).alias(names[1]))


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "vector") -> DataFrame:
    """The ``k`` largest integer inner products of each query with all other vectors.

    ``vectors`` has an id and an array of integers; ``is_query`` picks the rows
    that are queries. Returns (query_id, rank from 1, vec_id, score), ties to the
    smaller id, fewer rows if there are fewer vectors. Rows with null ids, null
    or empty vectors or null components take no part; only vectors of equal
    length are compared. Equal ids count as one vector's copies and are never
    each other's results. Components beyond ``LARGEST`` count as that, and
    scores beyond a 64-bit number as the largest or smallest one.
    """
    known = staged(vectors.select(F.col(id_col).alias("vec_id"), F.transform(F.col(vector_col).cast("array<long>"), lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), x))).alias("vector"),
                                  is_query.alias("is_query"))
                   .filter(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", F.isnull)), "vectors")
    # Of equal vectors only the k + 1 smallest ids can be results: one of them may be the query itself.
    order = Window.partitionBy("vector").orderBy("vec_id")
    stored = staged(known.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= k + 1)
                    .select("vec_id", "vector"), "vectors-stored")
    low, high, count = stored.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector")), F.count("*")).first()
    queries = known.filter("is_query").select("vec_id", "vector")
    low, high = low or 0, high or 0
    width = (high - low) // CELLS + 1
    cell = lambda x: F.lpad(F.hex(F.floor((x - F.lit(low)) / F.lit(width)).cast("int")), 2, "0")
    file = staged(_blocks(stored, BLOCK, count, F.unhex(F.array_join(F.transform("vector", cell), "")), ("ids", "cells")),
                  "vectors-approximated")
    little = lambda x: F.concat(*[F.lpad(F.hex(F.shiftright(x, 8 * i).bitwiseAND(F.lit(255))), 2, "0") for i in range(8)])
    asked = staged(_blocks(queries, QUERY_BLOCK, queries.count(), F.unhex(F.array_join(F.transform("vector", little), "")),
                           ("query_ids", "queries")), "vectors-asked")
    # Every block of queries meets every block of the file.
    numbers = asked.agg(F.max("number")).first()[0]
    pairs = file.withColumn("asked", F.explode(F.sequence(F.lit(0), F.lit(numbers or 0)))).join(
        asked.withColumnRenamed("number", "asked"), ["dims", "asked"]).select("ids", "cells", "query_ids", "queries")
    bounded = staged(pairs.repartition(F.xxhash64("ids", "query_ids")).mapInPandas(
        _bounds(k, low, width), "query_id long, vec_id long, lower double, upper double"), "vectors-bounded")
    by_lower = Window.partitionBy("query_id").orderBy(F.desc("lower"))
    limit = bounded.withColumn("place", F.row_number().over(by_lower)).filter(F.col("place") == k).select(
        "query_id", F.col("lower").alias("kth"))
    open_pairs = staged(bounded.join(limit, "query_id", "left").filter("kth is null or upper >= kth")
                        .withColumn("place", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("upper"))))
                        .select("query_id", "vec_id", "upper", "place"), "vectors-open")
    of_query = queries.dropDuplicates(["vec_id"]).select(F.col("vec_id").alias("query_id"), F.col("vector").alias("q"))
    of_stored = stored.dropDuplicates(["vec_id"])

    # Plain 64-bit numbers wherever no sum can leave their range.
    dims = stored.agg(F.max(F.size("vector"))).first()[0] or 0
    kind = "long" if dims * max(abs(low), abs(high)) ** 2 < 1 << 63 else "decimal(18,0)"
    total = "long" if kind == "long" else "decimal(38,0)"

    def exact(some: DataFrame) -> DataFrame:
        products = F.zip_with("q", "vector", lambda a, b: a.cast(kind) * b.cast(kind))
        return some.join(of_query, "query_id").join(of_stored, "vec_id").select(
            "query_id", "vec_id", F.aggregate(products, F.lit(0).cast(total), lambda a, b: (a + b).cast(total)).alias("score"))

    first = staged(exact(open_pairs.filter(F.col("place") <= k)), "vectors-first")
    reached = first.groupBy("query_id").agg(F.min("score").alias("reached"))
    rest = exact(open_pairs.filter(F.col("place") > k).join(reached, "query_id").filter("upper >= reached"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (first.unionByName(rest).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", F.greatest(F.lit(-(1 << 63)), F.least(F.lit((1 << 63) - 1), F.col("score")))
                    .cast("long").alias("score")))
