"""Jobs over a co-appearance graph given as adjacency text lines and a table
of vertex names: edges, degrees, the most and least connected vertices and
breadth-first distances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import graph as G
from kestrel.operators import paths as P
from kestrel.operators import relational as R
from kestrel.tables import read_table


def _lines(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "hero_lines").select("value")


def _names(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "hero_names").select("id", "name")


def adjacency_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One directed edge per listed neighbour; isolated vertices keep a null neighbour."""
    return G.parse_adjacency(_lines(spark, data_dir))


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed neighbours per vertex over all its lines."""
    return G.vertex_degrees(G.parse_adjacency(_lines(spark, data_dir)))


def literal_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbour counts as a split at every single space gives them."""
    return G.literal_degree(_lines(spark, data_dir))


def named_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degrees of vertices that have a name (inner join on id)."""
    degrees = vertex_degrees(spark, data_dir)
    return R.join_names(degrees, _names(spark, data_dir), "id").select("id", "name", "degree")


def most_connected_of(edges: DataFrame, names: DataFrame) -> DataFrame:
    """``id, name, degree`` of the vertex of greatest degree (ties to the
    smaller id), chosen before its name is looked up."""
    top = R.extreme_row(G.vertex_degrees(edges), "degree", "id", largest=True)
    return R.attach_to_few(top, names, "id", "name").select("id", "name", "degree")


def least_connected_of(edges: DataFrame, names: DataFrame) -> DataFrame:
    """``id, name, degree`` of the named vertices tied at the lowest degree;
    the minimum is taken over all vertices before names are joined."""
    lowest = R.rows_at_minimum(G.vertex_degrees(edges), "degree")
    return R.join_names(lowest, names, "id").select("id", "name", "degree")


def most_connected(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vertex of greatest degree and its name."""
    return most_connected_of(G.parse_adjacency(_lines(spark, data_dir)), _names(spark, data_dir))


def least_connected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named vertices tied at the lowest degree."""
    return least_connected_of(G.parse_adjacency(_lines(spark, data_dir)), _names(spark, data_dir))


def bfs_distances(spark: SparkSession, data_dir: str, source: int = 1, max_depth: int = 10) -> DataFrame:
    """Least directed hop count from ``source`` to every vertex reachable
    within ``max_depth`` edges."""
    result = G.breadth_first(G.parse_adjacency(_lines(spark, data_dir)), source, max_depth)
    return result.distances.select(F.col("id").cast("bigint"), F.col("distance").cast("int"))


def degrees_of_separation(spark: SparkSession, data_dir: str, source: int = 1, target: int = 1040,
                          max_depth: int = 10) -> DataFrame:
    """One row: the level at which a directed search from ``source`` first
    reaches ``target`` and the number of edges into it from the level before
    (null and 0 when it is not reached within ``max_depth``)."""
    result = G.breadth_first(G.parse_adjacency(_lines(spark, data_dir)), source, max_depth, target=target)
    return spark.createDataFrame([(result.distance, result.hits)], "distance int, hits bigint")


def vertex_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Influence of every vertex with its name: being listed by influential
    vertices counts more than being listed often."""
    found = G.influence(G.parse_adjacency(_lines(spark, data_dir)))
    return R.broadcast_lookup(found, _names(spark, data_dir), "id", "name").select("id", "name", "influence")


def separation_path(spark: SparkSession, data_dir: str, source: int = 1, target: int = 1040,
                    max_depth: int = 10) -> DataFrame:
    """The chain of heroes that links two of them by the fewest co-appearances."""
    path = P.separation_path(G.parse_adjacency(_lines(spark, data_dir)), source, target, max_depth)
    steps = spark.createDataFrame(list(enumerate(path)), "step int, id bigint")
    return R.attach_to_few(steps, _names(spark, data_dir), "id", "name").select("step", "id", "name")


def landmark_distances(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Distances between every vertex and the ``k`` best-connected ones, which
    bound the separation of any two vertices."""
    edges = G.parse_adjacency(_lines(spark, data_dir))
    landmarks = R.top_k(G.vertex_degrees(edges).filter("id is not null"), [F.desc("degree"), F.asc("id")], k).collect()
    return P.landmark_distances(edges, [row["id"] for row in landmarks])


def separation_profile(spark: SparkSession, data_dir: str, max_depth: int = 10) -> DataFrame:
    """How many pairs of vertices lie within each number of steps, to a few percent."""
    return P.reach_profile(G.parse_adjacency(_lines(spark, data_dir)), max_depth)


_EDGES_SQL = """
WITH t AS (SELECT string_split_regex(trim(value, ' \t'), '\\s+') AS t FROM hero_lines WHERE trim(value, ' \t') <> ''),
e AS (SELECT CAST(t[1] AS BIGINT) AS src, CAST(d AS BIGINT) AS dst
      FROM t, LATERAL (SELECT unnest(CASE WHEN len(t) > 1 THEN t[2:] ELSE [NULL] END) AS d))
"""

ADJACENCY_EDGES_SQL = _EDGES_SQL + "SELECT src, dst FROM e"

VERTEX_DEGREES_SQL = _EDGES_SQL + "SELECT src AS id, count(dst) AS degree FROM e GROUP BY src"

LITERAL_DEGREE_SQL = """
SELECT CAST(string_split(value, ' ')[1] AS BIGINT) AS id, CAST(sum(len(string_split(value, ' ')) - 1) AS BIGINT) AS degree
FROM hero_lines GROUP BY 1
"""

NAMED_DEGREES_SQL = _EDGES_SQL + """
SELECT d.id, n.name, d.degree FROM (SELECT src AS id, count(dst) AS degree FROM e GROUP BY src) d
JOIN hero_names n ON n.id = d.id
"""

MOST_CONNECTED_SQL = _EDGES_SQL + """
, d AS (SELECT src AS id, count(dst) AS degree FROM e GROUP BY src ORDER BY degree DESC, id ASC LIMIT 1)
SELECT d.id, n.name, d.degree FROM d LEFT JOIN hero_names n ON n.id = d.id
"""

LEAST_CONNECTED_SQL = _EDGES_SQL + """
, d AS (SELECT src AS id, count(dst) AS degree FROM e GROUP BY src)
SELECT d.id, n.name, d.degree FROM d JOIN hero_names n ON n.id = d.id
WHERE d.degree = (SELECT min(degree) FROM d)
"""

BFS_DISTANCES_SQL = _EDGES_SQL.replace("WITH t AS", "WITH RECURSIVE t AS") + """
, r(id, distance) AS (
  SELECT 1::BIGINT, 0
  UNION
  SELECT e.dst, r.distance + 1 FROM r JOIN e ON e.src = r.id WHERE r.distance < 10 AND e.dst IS NOT NULL)
SELECT id, min(distance)::INT AS distance FROM r GROUP BY id
"""
