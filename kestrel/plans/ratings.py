"""Jobs over the ratings and titles tables: counts, most-rated items, title
lookups and item-to-item recommendations.

Every job takes the session and the folder of the data set and returns a
lazy DataFrame. The SQL constants beside the jobs state the same results in
plain SQL over tables named like the inputs; the test suite runs them on
DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import relational as R
from kestrel.operators import similarity as S
from kestrel.operators.ordering import running_totals
from kestrel.session import fresh_dir
from kestrel.sources.sinks import read_csv_back, write_csv
from kestrel.tables import read_table


def _ratings(spark, data_dir):
    return read_table(spark, data_dir, "ratings")


def _titles(spark, data_dir):
    return read_table(spark, data_dir, "titles")


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per star value (null ratings form one group)."""
    return R.count_by(_ratings(spark, data_dir).select("rating"), "rating").select(
        F.col("rating").cast("int"), F.col("n").cast("bigint"))


RATING_HISTOGRAM_SQL = """
SELECT rating, count(*) AS n FROM ratings GROUP BY rating
"""


def attach_titles_to_top(top: DataFrame, titles: DataFrame) -> DataFrame:
    """Left-attach titles to an already chosen, k-row result; the titles
    never change which rows were chosen (see ``relational.attach_to_few``)."""
    return R.attach_to_few(top, titles, "item_id", "title")


def popular_items_of(ratings: DataFrame, titles: DataFrame | None = None, k: int = 10) -> DataFrame:
    """``item_id, n[, title]``: the ``k`` most-rated items (ties to the smaller
    id); titles, when given, are attached after the items are chosen."""
    counts = R.count_by(ratings.select("item_id"), "item_id")
    top = R.top_k(counts, [F.col("n").desc(), F.col("item_id").asc()], k)
    top = top.select("item_id", F.col("n").cast("bigint").alias("n"))
    if titles is None:
        return top
    return attach_titles_to_top(top, titles).select("item_id", "n", "title")


def popular_items(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most-rated items (ties to the smaller id), then their titles."""
    return popular_items_of(_ratings(spark, data_dir), _titles(spark, data_dir), k)


POPULAR_ITEMS_SQL = """
WITH c AS (SELECT item_id, count(*) AS n FROM ratings GROUP BY item_id),
     top AS (SELECT item_id, n FROM c ORDER BY n DESC, item_id ASC LIMIT 10)
SELECT top.item_id, top.n, t.title FROM top LEFT JOIN titles t ON t.item_id = top.item_id
"""


def rating_counts_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows per rated item, with its title from the title dimension
    (a size-checked broadcast join)."""
    counts = R.count_by(_ratings(spark, data_dir).select("item_id"), "item_id")
    return R.broadcast_lookup(counts, _titles(spark, data_dir), "item_id", "title").select(
        "item_id", F.col("n").cast("bigint").alias("n"), "title")


RATING_COUNTS_BY_ITEM_SQL = """
SELECT c.item_id, c.n, t.title
FROM (SELECT item_id, count(*) AS n FROM ratings GROUP BY item_id) c
LEFT JOIN titles t ON t.item_id = c.item_id
"""


def item_title_lookup(spark: SparkSession, data_dir: str, item_id: int = 17) -> DataFrame:
    """The title row of one item id (the filter reaches the Parquet scan)."""
    return R.lookup_by_key(_titles(spark, data_dir), "item_id", item_id, ["item_id", "title"])


ITEM_TITLE_LOOKUP_SQL = """
SELECT item_id, title FROM titles WHERE item_id = 17
"""


def leading_titles(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` title rows with the smallest item ids."""
    return R.first_rows(_titles(spark, data_dir).select("item_id", "title", "release_date"),
                        [F.col("item_id").asc()], n)


LEADING_TITLES_SQL = """
SELECT item_id, title, release_date FROM titles ORDER BY item_id LIMIT 10
"""


def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine similarity of every co-rated item pair (norms over co-raters)."""
    return S.item_similarity(_ratings(spark, data_dir).select("user_id", "item_id", "rating"))


ITEM_SIMILARITY_SQL = """
WITH p AS (
  SELECT a.item_id AS item1, b.item_id AS item2,
         CASE WHEN a.rating IS NOT NULL AND b.rating IS NOT NULL THEN 1 ELSE 0 END AS both_ok,
         CAST(a.rating AS BIGINT) AS r1, CAST(b.rating AS BIGINT) AS r2
  FROM ratings a JOIN ratings b ON a.user_id = b.user_id AND a.item_id < b.item_id),
m AS (
  SELECT item1, item2,
         CAST(sum(CASE WHEN both_ok = 1 THEN r1 * r2 END) AS BIGINT) AS xy,
         CAST(sum(CASE WHEN both_ok = 1 THEN r1 * r1 END) AS BIGINT) AS xx,
         CAST(sum(CASE WHEN both_ok = 1 THEN r2 * r2 END) AS BIGINT) AS yy,
         CAST(sum(both_ok) AS BIGINT) AS num_pairs
  FROM p GROUP BY item1, item2)
SELECT item1, item2,
       CASE WHEN sqrt(CAST(xx AS DOUBLE)) * sqrt(CAST(yy AS DOUBLE)) <> 0
            THEN CAST(xy AS DOUBLE) / (sqrt(CAST(xx AS DOUBLE)) * sqrt(CAST(yy AS DOUBLE)))
            ELSE 0.0 END AS score,
       num_pairs
FROM m
"""


def similar_items_of(ratings: DataFrame, titles: DataFrame, item: int, min_score: float = 0.97,
                     min_pairs: int = 50, k: int = 10) -> DataFrame:
    """``item_id, title, score, num_pairs``: the best ``k`` partners of one
    item above both thresholds, with titles."""
    partners = S.partners_of_item(ratings.select("user_id", "item_id", "rating"), item)
    top = S.best_partners(partners, min_score, min_pairs, k)
    return attach_titles_to_top(top, titles).select("item_id", "title", "score", "num_pairs")


def similar_items(spark: SparkSession, data_dir: str, item: int = 17, min_score: float = 0.97,
                  min_pairs: int = 50, k: int = 10) -> DataFrame:
    """The best ``k`` partners of one item above both thresholds, with titles."""
    return similar_items_of(_ratings(spark, data_dir), _titles(spark, data_dir), item, min_score, min_pairs, k)


SIMILAR_ITEMS_SQL = f"""
WITH s AS ({ITEM_SIMILARITY_SQL}),
c AS (
  SELECT CASE WHEN item1 = 17 THEN item2 ELSE item1 END AS item_id, score, num_pairs
  FROM s WHERE (item1 = 17 OR item2 = 17) AND score > 0.97 AND num_pairs > 50
  ORDER BY score DESC, item_id ASC LIMIT 10)
SELECT c.item_id, t.title, c.score, c.num_pairs FROM c LEFT JOIN titles t ON t.item_id = c.item_id
"""


def item_neighbours_of(ratings: DataFrame, titles: DataFrame, min_score: float = 0.97, min_pairs: int = 50,
                       k: int = 10) -> DataFrame:
    """``item_id, partner_id, partner_title, score, num_pairs``: every item's
    best ``k`` partners above the thresholds."""
    sim = S.item_similarity(ratings.select("user_id", "item_id", "rating"), min_pairs=min_pairs)
    lists = S.neighbour_lists(sim, min_score, min_pairs, k)
    names = titles.select(F.col("item_id").alias("partner_id"), F.col("title").alias("partner_title"))
    return R.broadcast_lookup(lists, names, "partner_id", "partner_title").select(
        "item_id", "partner_id", "partner_title", "score", "num_pairs")


def item_neighbours(spark: SparkSession, data_dir: str, min_score: float = 0.97, min_pairs: int = 50,
                    k: int = 10) -> DataFrame:
    """Every item's best ``k`` partners above the thresholds, with the
    partner's title: the precomputed table a recommendation service reads."""
    return item_neighbours_of(_ratings(spark, data_dir), _titles(spark, data_dir), min_score, min_pairs, k)


ITEM_NEIGHBOURS_SQL = f"""
WITH s AS ({ITEM_SIMILARITY_SQL}),
k AS (SELECT * FROM s WHERE score > 0.97 AND num_pairs > 50),
m AS (SELECT item1 AS item_id, item2 AS partner_id, score, num_pairs FROM k
      UNION ALL SELECT item2, item1, score, num_pairs FROM k),
r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, partner_id ASC) AS rk FROM m)
SELECT r.item_id, r.partner_id, t.title AS partner_title, r.score, r.num_pairs
FROM r LEFT JOIN titles t ON t.item_id = r.partner_id WHERE rk <= 10
"""


def item_similarity_capped(spark: SparkSession, data_dir: str, cap: int = 100) -> DataFrame:
    """Item similarity where one task meets at most about ``cap`` ratings of a
    user per side. Heavy raters are cut into slices; all ratings count, so the
    result equals ``item_similarity``."""
    return S.item_similarity(_ratings(spark, data_dir), slice_rows=cap)


TITLE_CSV_SCHEMA = "item_id bigint, title string, release_date string"


def write_titles_csv(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the titles as CSV (header line, no index column, quoting where
    needed) and return what reads back from the written folder."""
    path = path or fresh_dir(spark, "titles-csv")
    write_csv(_titles(spark, data_dir).select("item_id", "title", "release_date"), path)
    return read_csv_back(spark, path, TITLE_CSV_SCHEMA)


WRITE_TITLES_CSV_SQL = """
SELECT item_id, title, release_date FROM titles
"""


def similar_items_reachable(spark: SparkSession, data_dir: str, item: int = 17) -> DataFrame:
    """``similar_items`` with thresholds that rating data of this density
    reaches (score above 0.9, more than 5 co-ratings)."""
    return similar_items(spark, data_dir, item=item, min_score=0.9, min_pairs=5)


SIMILAR_ITEMS_REACHABLE_SQL = SIMILAR_ITEMS_SQL.replace("score > 0.97 AND num_pairs > 50",
                                                        "score > 0.9 AND num_pairs > 5")


def item_neighbours_reachable(spark: SparkSession, data_dir: str) -> DataFrame:
    """``item_neighbours`` with thresholds that rating data of this density
    reaches (score above 0.9, more than 5 co-ratings)."""
    return item_neighbours(spark, data_dir, min_score=0.9, min_pairs=5)


ITEM_NEIGHBOURS_REACHABLE_SQL = ITEM_NEIGHBOURS_SQL.replace("score > 0.97 AND num_pairs > 50",
                                                            "score > 0.9 AND num_pairs > 5")


def recommend_items(spark: SparkSession, data_dir: str, min_pairs: int = 50, k: int = 10) -> DataFrame:
    """For every user the ``k`` unrated items most similar to what they rated, with titles."""
    ratings = _ratings(spark, data_dir).select("user_id", "item_id", "rating")
    best = S.recommendations(ratings, S.item_similarity(ratings, min_pairs=min_pairs), min_pairs, k)
    return R.broadcast_lookup(best, _titles(spark, data_dir), "item_id", "title").select(
        "user_id", "position", "item_id", "title", "strength")


RECOMMEND_ITEMS_SQL = f"""
WITH s AS ({ITEM_SIMILARITY_SQL}),
p AS (SELECT item1 AS a, item2 AS b, score FROM s WHERE num_pairs > 50
      UNION ALL SELECT item2, item1, score FROM s WHERE num_pairs > 50),
c AS (SELECT r.user_id, p.b AS item_id, sum(p.score * r.rating) AS strength
      FROM ratings r JOIN p ON p.a = r.item_id WHERE r.rating IS NOT NULL AND r.user_id IS NOT NULL GROUP BY 1, 2),
n AS (SELECT c.* FROM c WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = c.user_id AND r.item_id = c.item_id)),
o AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(strength, 9) DESC, item_id) AS position FROM n)
SELECT o.user_id, CAST(o.position AS INTEGER) AS position, o.item_id, t.title, o.strength
FROM o LEFT JOIN titles t ON t.item_id = o.item_id WHERE position <= 10
"""


def rating_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and mean of all ratings up to each moment, over the whole table."""
    moments = _ratings(spark, data_dir).groupBy("rated_at").agg(
        F.count("*").alias("n"), F.count("rating").alias("rated"), F.sum("rating").alias("stars"))
    running = running_totals(moments, ["rated_at"], {
        "running_n": F.col("n"), "running_rated": F.col("rated"), "running_stars": F.col("stars")})
    mean = F.when(F.col("running_rated") > 0, F.col("running_stars") / F.col("running_rated"))
    return running.select("rated_at", "n", "running_n", mean.alias("running_avg"))


RATING_GROWTH_SQL = """
WITH m AS (SELECT rated_at, count(*) AS n, count(rating) AS k, sum(rating) AS s FROM ratings GROUP BY rated_at)
SELECT rated_at, n, CAST(sum(n) OVER w AS BIGINT) AS running_n, sum(s) OVER w / nullif(sum(k) OVER w, 0) AS running_avg
FROM m WINDOW w AS (ORDER BY rated_at)
"""


def user_activity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """All users by number of ratings, with the share of all ratings that the most active ones hold."""
    users = R.count_by(_ratings(spark, data_dir), "user_id")
    ranked = running_totals(users, [F.desc("n"), F.asc("user_id")], {"position": F.lit(1), "running_n": F.col("n")})
    every = ranked.agg(F.max("running_n").alias("every"))
    return ranked.crossJoin(F.broadcast(every)).select(
        "user_id", "position", "n", (F.col("running_n") / F.col("every")).alias("running_share"))


USER_ACTIVITY_RANKING_SQL = """
WITH u AS (SELECT user_id, count(*) AS n FROM ratings GROUP BY user_id)
SELECT user_id, row_number() OVER w AS position, n, sum(n) OVER w / (SELECT count(*) FROM ratings) AS running_share
FROM u WINDOW w AS (ORDER BY n DESC, user_id)
"""
