"""Directed graphs held as edge tables: adjacency parsing, degrees and
breadth-first search.

Breadth-first search is a loop of distributed joins, one level per
iteration: the frontier joins the edge table (written once, bucketed by
``src``, so it is never shuffled again) on ``src``, vertices already visited
are removed, and the new level is written as a reliable checkpoint to the
shared folder, so the plan never grows with the depth and a lost executor
does not send the job back to level one. The
only values brought to the driver are two numbers per level (the size of
the new level and, for a target search, its hits), observed while the level
is written.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from kestrel.functions.records import head_and_tail_size
from kestrel.functions.text import split_literal, split_whitespace
from kestrel.session import shared_dir


def parse_adjacency(lines: DataFrame, col: str = "value") -> DataFrame:
    """``src, dst``: the first white-space separated token of a line is the
    vertex, every further token one neighbour (repeats and self-listings
    kept). A line without neighbours gives ``(src, null)``, so isolated
    vertices survive. Lines of one vertex are not merged."""
    tokens = lines.select(split_whitespace(col).alias("t")).filter(F.size("t") > 0)
    return tokens.select(
        F.get("t", 0).try_cast("bigint").alias("src"),
        F.explode_outer(F.slice("t", 2, F.greatest(F.size("t") - 1, F.lit(0)))).alias("d"),
    ).select("src", F.col("d").try_cast("bigint").alias("dst"))


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """``id, degree``: non-null neighbours listed per source vertex, repeats
    counted; a vertex with only an empty line has degree 0."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count("dst").alias("degree"))


def literal_degree(lines: DataFrame, col: str = "value") -> DataFrame:
    """``id, degree`` as a split at every single space gives it: fields minus
    one per line, summed per first field, so a trailing space counts as a
    neighbour."""
    first, others = head_and_tail_size("f")
    fields = lines.select(split_literal(col, " ").alias("f"))
    return (fields.select(first.try_cast("bigint").alias("id"), others.alias("k"))
            .filter(F.col("id").isNotNull())
            .groupBy("id").agg(F.sum("k").cast("bigint").alias("degree")))


def edge_multiset(edges: DataFrame) -> DataFrame:
    """``src, dst, m``: distinct directed edges with their multiplicity."""
    return (edges.filter(F.col("src").isNotNull() & F.col("dst").isNotNull())
            .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("m")))


def expand_frontier(frontier: DataFrame, edges: DataFrame, visited: DataFrame) -> DataFrame:
    """``id, hits``: unvisited vertices one edge away from the frontier, with
    the number of edge rows from the frontier into each.

    "Not yet visited" is a left join on the reached vertices followed by a
    null test, applied after the per-vertex aggregate, so the optimizer
    cannot move it below the frontier join onto the (large) edge table.
    """
    reached = frontier.join(edges, frontier["id"] == edges["src"]).select(F.col("dst").alias("id"), "m")
    found = reached.groupBy("id").agg(F.sum("m").alias("hits"))
    seen = visited.select(F.col("id").alias("_seen"))
    return (found.join(seen, found["id"] == seen["_seen"], "left")
            .filter(F.col("_seen").isNull()).select("id", "hits"))


@dataclass
class SearchResult:
    distances: DataFrame
    distance: int | None
    hits: int


def _checkpoint(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)  # makes sure the shared folder is the checkpoint folder
    return df.checkpoint(eager=True)


def bucketed_by_source(edges: DataFrame, name: str, buckets: int | None = None, key: str = "src") -> DataFrame:
    """Write the edge table once, bucketed by ``src`` (or another ``key``), as
    a table in the shared folder and read it back.

    Every search level joins the frontier to the edges on ``src``; with the
    edges bucketed, only the frontier moves and the edge table is never
    shuffled again, and the written table survives lost executors. The
    bucket count defaults to ``spark.sql.shuffle.partitions``, the number the
    frontier is shuffled into, so both sides line up; size that setting to
    the edge table (a few hundred megabytes per bucket).
    """
    spark = edges.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Dealt out the way the buckets are, each task writes one file.
    (edges.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
     .option("path", f"{shared_dir(spark)}/{name}").saveAsTable(name))
    return spark.table(name)


@contextmanager
def bucketed_edges(edges: DataFrame, key: str = "src") -> Iterator[DataFrame]:
    """The edge table of ``bucketed_by_source`` for as long as a search needs it.

    Results must be checkpointed by then: the table leaves the catalog. It is
    external, so its files stay."""
    name = f"kestrel_edges_{uuid.uuid4().hex[:12]}"
    try:
        yield bucketed_by_source(edges, name, key=key)
    finally:
        edges.sparkSession.sql(f"DROP TABLE IF EXISTS {name}")


def breadth_first(edges: DataFrame, source: int, max_depth: int = 10, target: int | None = None) -> SearchResult:
    """Level-synchronous directed search from ``source``.

    Returns every vertex reached within ``max_depth`` edges with its least
    distance (the source at 0). With a ``target`` the search stops at the
    first level that reaches it and reports that level and the number of edge
    rows from the previous level into the target, repeats counted.
    """
    with bucketed_edges(edge_multiset(edges)) as weighted:
        return _search(weighted, source, max_depth, target)


def _search(weighted: DataFrame, source: int, max_depth: int, target: int | None) -> SearchResult:
    spark = weighted.sparkSession
    level = spark.range(1).select(F.lit(source).cast("bigint").alias("id"))
    visited = level.select("id", F.lit(0).alias("distance"))
    if target is not None and target == source:
        return SearchResult(visited, 0, 0)
    frontier = level
    for depth in range(1, max_depth + 1):
        # One checkpoint per level, its size and hits observed while it is
        # written; the visited set is a union of checkpointed levels, so its
        # plan stays shallow.
        seen = Observation(f"level-{depth}")
        found = expand_frontier(frontier, weighted, visited.select("id")).observe(
            seen, F.count(F.lit(1)).alias("n"),
            F.sum(F.when(F.col("id") == F.lit(target), F.col("hits"))).alias("hits"))
        found = _checkpoint(found)
        stats = seen.get
        if stats["n"] == 0:
            break
        visited = visited.unionByName(found.select("id", F.lit(depth).alias("distance")))
        if target is not None and stats["hits"]:
            return SearchResult(visited, depth, int(stats["hits"]))
        frontier = found.select("id")
    return SearchResult(visited, None, 0)


def influence(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8) -> DataFrame:
    """``id, influence`` of every vertex: the share of time a reader spends there
    who follows a random listed neighbour with probability ``damping`` and
    otherwise, or where there is none, goes to any vertex.

    ``edges`` has (src, dst); repeats count, and a null ``dst`` only names a
    vertex. Values sum to 1, and all of them together are off by at most
    ``tolerance``. The edge table is written once, bucketed by ``src``; each
    round moves only one partial sum per vertex and is checkpointed.
    """
    degrees = edges.filter("dst is not null").groupBy("src").agg(F.count("dst").alias("degree"))
    shares = edge_multiset(edges).join(degrees, "src").select("src", "dst", (F.col("m") / F.col("degree")).alias("share"))
    ids = edges.select(F.explode(F.array("src", "dst")).alias("id")).filter("id is not null").distinct()
    vertices = _checkpoint(ids.join(degrees.select(F.col("src").alias("id"), F.lit(False).alias("ends")), "id", "left")
                           .select("id", F.coalesce("ends", F.lit(True)).alias("ends")))
    count = vertices.count()
    if not count:
        return edges.sparkSession.createDataFrame([], "id bigint, influence double")
    with bucketed_edges(shares) as table:
        return _settled(vertices, table, count, damping, tolerance)


def _settled(vertices: DataFrame, shares: DataFrame, count: int, damping: float, tolerance: float) -> DataFrame:
    """Rounds of passing influence on until it moves no more.

    A round starts from a mix of the last three results (Anderson's method),
    which takes far fewer rounds than starting from the last one alone. How far
    a round moves its start bounds the error whatever the start was, so the mix
    never harms the result. ``new`` is what the last round gave and ``moved`` how
    far from its start; ``new1`` and ``moved1`` belong to the round before, and so on.
    """
    none = F.lit(0.0)
    now = vertices.select("id", "ends", F.lit(1.0 / count).alias("new"), *[none.alias(name) for name in _EARLIER])
    # Influence held by vertices without neighbours, after each of the last rounds.
    stuck = [vertices.filter("ends").count() / count] * 3
    weights, rounds, last, plain = (0.0, 0.0), 0, float("inf"), 0
    while True:
        start = F.col("new") - sum(w * (F.col("new") - F.col(old)) for w, old in zip(weights, ("new1", "new2")))
        held = stuck[0] - sum(w * (stuck[0] - old) for w, old in zip(weights, stuck[1:]))
        now = now.select("id", "ends", start.alias("start"), F.col("new").alias("new1"), F.col("moved").alias("moved1"),
                         F.col("new1").alias("new2"), F.col("moved1").alias("moved2"))
        kept = ("start", "new1", "moved1", "new2", "moved2")
        given = now.join(shares, now["id"] == shares["src"]).groupBy(F.col("dst").alias("id")).agg(
            F.sum(F.col("start") * F.col("share")).alias("given"))
        new = (1 - damping) / count + damping * (F.coalesce("given", none) + held / count)
        seen = Observation()
        a, b, own = F.col("moved") - F.col("moved1"), F.col("moved") - F.col("moved2"), F.col("moved")
        now = _checkpoint(now.join(given, "id", "left").select("id", "ends", *kept, new.alias("new"))
                          .withColumn("moved", F.col("new") - F.col("start")).observe(
            seen, F.sum(F.abs("moved")).alias("moved"), F.sum(F.when(F.col("ends"), F.col("new")).otherwise(0.0)).alias("stuck"),
            *[F.sum(one * other).alias(name) for name, one, other in
              (("aa", a, a), ("ab", a, b), ("bb", b, b), ("ao", a, own), ("bo", b, own))])
            .select("id", "ends", "new", "moved", "new1", "moved1", "new2", "moved2"))
        sums = seen.get
        rounds, stuck = rounds + 1, [sums["stuck"], *stuck[:2]]
        # What later rounds can still move is a geometric series.
        if sums["moved"] * damping / (1 - damping) <= tolerance:
            return now.select("id", F.col("new").alias("influence"))
        # After a mix that led astray, some rounds go without; each time more of them.
        if sums["moved"] > last:
            plain = 2 * plain + 3
            resume = rounds + plain
        last = sums["moved"]
        weights = (0.0, 0.0) if rounds < 3 or plain and rounds < resume else _weights(sums)


_EARLIER = ("moved", "new1", "moved1", "new2", "moved2")


def _weights(sums: dict[str, float]) -> tuple[float, float]:
    """How much of the last two changes to take back, so that the expected move is least."""
    products = np.array([[sums["aa"], sums["ab"]], [sums["ab"], sums["bb"]]])
    return tuple(np.linalg.lstsq(products, np.array([sums["ao"], sums["bo"]]), rcond=1e-12)[0].tolist())
