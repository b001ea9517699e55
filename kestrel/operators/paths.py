"""Shortest paths and distances between many vertices of a directed graph.

``separation_path`` searches from both ends and grows the smaller side, so it
visits far fewer vertices than a search from one end. ``landmark_distances``
runs the searches from and to all landmarks at once, and ``reach_profile``
estimates how many vertices every vertex reaches with one small sketch each.

All write the edges once, bucketed by the side that the search joins on, so
each round only moves what it has newly reached, and every round is
written to the shared folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from kestrel.operators import sketches as S
from kestrel.operators.graph import bucketed_by_source, bucketed_edges, edge_multiset, expand_frontier
from kestrel.session import shared_dir


def _reversed(edges: DataFrame) -> DataFrame:
    rest = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), *rest)


class _Side:
    """The levels reached from one end of a path, nearest first."""

    def __init__(self, start: int, edges: DataFrame):
        self.edges = edges
        self.levels = [edges.sparkSession.range(1).select(F.lit(start).cast("bigint").alias("id"))]
        self.size = 1

    def grow(self, other: DataFrame) -> bool:
        """Add the next level; whether it meets the level ``other``."""
        seen = self.levels[0]
        for level in self.levels[1:]:
            seen = seen.unionByName(level)
        counts = Observation()
        found = expand_frontier(self.levels[-1], self.edges, seen).select("id")
        met = found.join(other.withColumn("met", F.lit(1)), "id", "left").observe(
            counts, F.count("*").alias("size"), F.count("met").alias("met")).checkpoint(eager=True)
        self.levels.append(met.select("id"))
        self.size = counts.get["size"]
        return counts.get["met"] > 0


def separation_path(edges: DataFrame, source: int, target: int, max_depth: int = 10) -> list[int]:
    """The vertices of the shortest directed path, both ends included; empty if
    there is none of at most ``max_depth`` edges.

    Of several shortest paths it takes the one with the smaller id where they
    first differ, seen from the source. Only the path itself, at most
    ``max_depth + 1`` ids, is brought to the driver.
    """
    if source == target:
        return [source]
    shared_dir(edges.sparkSession)
    distinct = edge_multiset(edges)
    with bucketed_edges(distinct) as forth, bucketed_edges(_reversed(distinct)) as back:
        near, far = _Side(source, forth), _Side(target, back)
        met = False
        while not met and near.size and far.size and len(near.levels) + len(far.levels) - 2 < max_depth:
            side, other = (near, far) if near.size <= far.size else (far, near)
            met = side.grow(other.levels[-1])
        if not met:
            return []
        # What lies on a shortest path: the vertices where both sides meet, and on
        # the source's side those that lead there.
        levels = far.levels[:-1][::-1]
        on_path = near.levels[-1].join(far.levels[-1], "id", "left_semi").checkpoint(eager=True)
        levels.insert(0, on_path)
        for level in near.levels[-2:0:-1]:
            before = on_path.join(back, on_path["id"] == back["src"]).select(F.col("dst").alias("id")).distinct()
            on_path = level.join(before, "id", "left_semi").checkpoint(eager=True)
            levels.insert(0, on_path)
        if len(near.levels) == 1:
            levels.pop(0)  # the source itself
        path = [source]
        for level in levels:
            steps = forth.filter(F.col("src") == path[-1]).select(F.col("dst").alias("id"))
            path.append(steps.join(level, "id", "left_semi").agg(F.min("id")).first()[0])
        return path


#: Landmarks of one search; each takes two bits of a 64-bit number.
MOST_LANDMARKS = 31


def landmark_distances(edges: DataFrame, landmarks: list[int]) -> DataFrame:
    """``landmark_id, id, from_landmark, to_landmark``: directed distances of any
    length between every landmark and every vertex linked to it, null where
    there is no path that way.

    One search serves all landmarks and both directions. A vertex holds one
    number per landmark and direction, and one bit of each is set in a 64-bit
    word while it is news to pass on; words that arrive together are merged
    before they are shuffled.
    """
    if len(landmarks) > MOST_LANDMARKS:
        raise ValueError(f"at most {MOST_LANDMARKS} landmarks in one search")
    spark, k = edges.sparkSession, len(landmarks)
    shared_dir(spark)
    schema = "landmark_id bigint, id bigint, from_landmark int, to_landmark int"
    if not k:
        return spark.createDataFrame([], schema)
    # The first k bits travel along the edges, the others against them.
    distinct = edge_multiset(edges).select("src", "dst", F.lit((1 << k) - 1).alias("lets"))
    both = distinct.unionByName(_reversed(distinct).withColumn("lets", F.lit(((1 << k) - 1) << k)))
    links = both.groupBy("src", "dst").agg(F.bit_or("lets").alias("lets"))
    starts = [(own, 1 << i | 1 << i + k, [0 if j % k == i else None for j in range(2 * k)])
              for i, own in enumerate(landmarks)]
    state = spark.createDataFrame(starts, "id bigint, news bigint, distances array<int>")
    with bucketed_edges(links) as table:
        depth, moving = 0, True
        while moving:
            depth += 1
            news = state.filter("news <> 0")
            sent = news.join(table, news["id"] == table["src"]).select(
                F.col("dst").alias("id"), F.col("news").bitwiseAND(F.col("lets")).alias("news"),
                F.lit(None).cast("array<int>").alias("distances")).filter("news <> 0")
            merged = sent.unionByName(state.withColumn("news", F.lit(0).cast("bigint"))).groupBy("id").agg(
                F.bit_or("news").alias("news"), F.any_value("distances", F.lit(True)).alias("distances"))
            known = F.coalesce("distances", F.array_repeat(F.lit(None).cast("int"), 2 * k))
            merged = merged.withColumn("distances", known)
            fresh = " | ".join(f"if(distances[{i}] is null, news & {1 << i}L, 0L)" for i in range(2 * k))
            merged = merged.withColumn("news", F.expr(fresh))
            arrived = F.array(*[F.when(F.col("news").bitwiseAND(F.lit(1 << i)) != 0, depth).otherwise(F.col("distances")[i])
                                for i in range(2 * k)])
            counts = Observation()
            state = merged.select("id", "news", arrived.alias("distances")).observe(
                counts, F.count(F.when(F.col("news") != 0, 1)).alias("moving")).checkpoint(eager=True)
            moving = counts.get["moving"] > 0
    pairs = F.explode(F.array(*[
        F.struct(F.lit(own).cast("bigint").alias("landmark_id"), F.col("id"), F.col("distances")[i].alias("from_landmark"),
                 F.col("distances")[i + k].alias("to_landmark")) for i, own in enumerate(landmarks)])).alias("pair")
    return state.select(pairs).select("pair.*").filter("from_landmark is not null or to_landmark is not null")


#: Vertices of a block, on average and at most from one neighbourhood.
BLOCK_SIZE = 4096


def _neighbourhoods(links: DataFrame, vertices: DataFrame, rounds: int = 6) -> DataFrame:
    """``id, cell``: vertices that are closely linked mostly share a cell.

    One vertex in 200 starts a cell; then each takes the cell most common among
    itself and its neighbours, several times over.
    """
    own = vertices.select(F.col("id").alias("src"), F.col("id").alias("dst"))
    cells = vertices.filter("pmod(xxhash64(id, 1), 200) = 0").select("id", F.col("id").alias("cell"))
    with bucketed_edges(links.unionByName(_reversed(links)).unionByName(own)) as table:
        for _ in range(rounds):
            heard = cells.join(table, cells["id"] == table["src"]).select(F.col("dst").alias("id"), "cell")
            # Dealt out by vertex once, which serves both groupings.
            votes = heard.repartition("id").groupBy("id", "cell").agg(F.count("*").alias("votes"))
            cells = votes.groupBy("id").agg(F.max_by("cell", F.struct("votes", "cell")).alias("cell")).checkpoint(eager=True)
    return vertices.join(cells, "id", "left").select("id", F.coalesce("cell", "id").alias("cell"))


def _blocks(links: DataFrame, vertices: DataFrame) -> DataFrame:
    """``id, block``: vertices dealt out to blocks of bounded size, neighbourhoods together where they fit."""
    count = -(-vertices.count() // BLOCK_SIZE)
    if count <= 1:
        return vertices.select("id", F.lit(0).alias("block"))
    cells = _neighbourhoods(links, vertices).checkpoint(eager=True)
    large = cells.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_SIZE).alias("parts")).filter("parts > 1")
    part = F.expr("pmod(xxhash64(id, 2), coalesce(parts, 1))")
    return cells.join(large, "cell", "left").select(
        "id", F.pmod(F.xxhash64("cell", part), F.lit(count)).cast("int").alias("block")).checkpoint(eager=True)


def reach_profile(edges: DataFrame, max_depth: int = 10) -> DataFrame:
    """``distance, pairs_within``: about how many ordered pairs of vertices are
    at most that many edges apart, for 0 to ``max_depth``.

    Every vertex keeps a sketch of the vertices it reaches. Each round merges
    the sketches of the vertices it leads to, which adds one edge to all paths
    at once; no pair of vertices is ever listed. Closely linked vertices share a
    block, and between blocks travels only what the last round brought. A null
    ``dst`` names a vertex without edges.
    """
    spark = edges.sparkSession
    shared_dir(spark)
    ids = edges.select(F.explode(F.array("src", "dst")).alias("id")).filter("id is not null")
    vertices = ids.distinct().checkpoint(eager=True)
    links = edge_multiset(edges).filter("src <> dst").select("src", "dst").checkpoint(eager=True)
    blocks = _blocks(links, vertices)
    # What dst reaches is passed on to src.
    ends = links.join(blocks.select(F.col("id").alias("dst"), "block"), "dst").join(
        blocks.select(F.col("id").alias("src"), F.col("block").alias("to")), "src")
    ends = ends.select("block", F.col("dst").alias("of"), F.col("src").alias("into"), "to")
    members = blocks.select(F.col("block").alias("block"), "id", F.xxhash64("id").alias("hash"))
    first = members.groupBy("block").cogroup(ends.groupBy("block")).applyInArrow(S.first_sketches, S.BLOCK_SCHEMA)
    # Up to one edge apart the pairs are the vertices and the links themselves.
    exact = [vertices.count(), vertices.count() + links.count()]
    totals: list[float] = []
    name = f"kestrel_reach_{uuid.uuid4().hex[:12]}"
    try:
        rounds = bucketed_by_source(first, name, key="block")
        while True:
            last = rounds.filter(F.col("depth") == len(totals)).agg(F.sum("pairs"), F.sum("moved")).first()
            reached = exact[len(totals)] if len(totals) < len(exact) else last[0]
            totals.append(max([float(reached), *totals]))
            if len(totals) > max_depth or not last[1]:
                break
            news = rounds.groupBy("block").applyInArrow(S.news_for_others, S.NEWS_SCHEMA)
            rounds.groupBy("block").cogroup(news.groupBy("block")).applyInArrow(
                S.next_sketches, S.BLOCK_SCHEMA).write.insertInto(name)
            rounds = spark.table(name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    totals += totals[-1:] * (max_depth + 1 - len(totals))  # nothing new is reached any more
    return spark.createDataFrame(list(enumerate(totals)), "distance int, pairs_within double")
