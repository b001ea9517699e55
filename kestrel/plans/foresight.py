"""Jobs that learn from earlier ratings and are judged by later ones:
recommendations compared with plain popularity, and predicted stars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.operators import relational as R
from kestrel.operators import similarity as S
from kestrel.operators.graph import bucketed_edges
from kestrel.operators.ordering import running_totals
from kestrel.tables import read_table

#: Ratings before 2023 are learned from, the others judge.
CUT = 1_672_531_200


def _before_and_after(spark: SparkSession, data_dir: str, cut: int) -> tuple[DataFrame, DataFrame]:
    ratings = read_table(spark, data_dir, "ratings").select("user_id", "item_id", "rating", "rated_at")
    return tuple(ratings.filter(part).drop("rated_at") for part in (F.col("rated_at") < cut, F.col("rated_at") >= cut))


def popular_hits(past: DataFrame, new: DataFrame, k: int, both: DataFrame | None = None) -> DataFrame:
    """``user_id, recommended, hits`` when every user is offered the ``k``
    most-rated items that they have not rated.

    ``new`` holds the items that each user turns to later. Nobody's list is
    written out: an item is on it if fewer than ``k`` more popular ones are
    unrated, which its place among all items and among the user's own tells.
    ``both`` may give the distinct ``user_id, item_id`` of ``past`` and ``new``
    with ``known`` 1 or 0; dealt out by user, they need no further shuffle.
    """
    places = running_totals(R.count_by(past, "item_id"), [F.desc("n"), F.asc("item_id")], {"position": F.lit(1)})
    items = places.count()
    if both is None:
        own = past.select("user_id", "item_id").distinct().withColumn("known", F.lit(1))
        both = own.unionByName(new.withColumn("known", F.lit(0)))
    placed = R.broadcast_lookup(both, places, "item_id", "position")
    # Items that nobody rated before have no place and come last, after all that can be offered.
    before = F.sum("known").over(Window.partitionBy("user_id").orderBy(F.asc_nulls_last("position"), "known")
                                 .rowsBetween(Window.unboundedPreceding, -1))
    offered = (F.col("known") == 0) & (F.col("position") - 1 - F.coalesce(before, F.lit(0)) < k)
    return placed.withColumn("hit", F.coalesce(offered, F.lit(False)).cast("bigint")).groupBy("user_id").agg(
        F.least(F.lit(k), F.lit(items) - F.sum("known")).alias("recommended"), F.sum("hit").alias("hits"))


def recommendation_quality(spark: SparkSession, data_dir: str, cut: int = CUT, min_pairs: int = 50,
                           k: int = 10) -> DataFrame:
    """Whether recommendations by similar items foresee what users rate next
    better than the most popular items do; one row per method."""
    ratings = read_table(spark, data_dir, "ratings").select(
        "user_id", "item_id", "rating", (F.col("rated_at") < cut).alias("earlier"))
    # Nearly every step looks at one user at a time, so the ratings are dealt out by user once.
    with bucketed_edges(ratings, "user_id") as dealt:
        past = dealt.filter("earlier").drop("earlier")
        both = dealt.groupBy("user_id", "item_id").agg(F.max(F.col("earlier").cast("int")).alias("known"))
        new = both.filter("known = 0").drop("known").join(past.select("user_id").distinct(), "user_id", "left_semi")
        return _judged(past, new, both, min_pairs, k)


def _judged(past: DataFrame, new: DataFrame, both: DataFrame, min_pairs: int, k: int) -> DataFrame:
    """One row per method, from earlier ratings and the items that their users turn to later."""
    users = new.select("user_id").distinct()
    similar = S.recommendations(past, S.item_similarity(past, min_pairs=min_pairs), min_pairs, k, sought=new)
    hits = similar.groupBy("user_id").agg(F.count("*").alias("recommended"), F.count_if("hit").alias("hits"))
    methods = {"similar": hits, "popular": popular_hits(past, new, k, both)}
    found = None
    for name, own in methods.items():
        judged = users.join(own, "user_id", "left").agg(
            F.lit(name).alias("method"), F.count("*").alias("users"),
            F.coalesce(F.sum("recommended"), F.lit(0)).cast("bigint").alias("recommended"),
            F.coalesce(F.sum("hits"), F.lit(0)).cast("bigint").alias("hits"),
            F.avg(F.coalesce(F.col("hits") > 0, F.lit(False)).cast("int")).alias("hit_rate"))
        found = judged if found is None else found.unionByName(judged)
    return found


#: Ratings that speak for the average before an item's or user's own ones do.
ITEM_PRIOR, USER_PRIOR = 10, 3


def predict_stars(past: DataFrame, wanted: DataFrame) -> DataFrame:
    """``user_id, item_id, predicted``: the stars that each user of ``wanted`` is expected to give the item.

    The mean rating is shifted by how far the item lies from it and by how far
    the user lies from the items they rated. Few ratings move it little, and
    unknown users and items not at all. Without a rating to learn from, nothing
    is predicted.
    """
    rated = past.filter("rating is not null")
    mean = rated.agg(F.avg("rating")).first()[0]
    if mean is None:
        return wanted.select("user_id", "item_id", F.lit(0.0).alias("predicted")).limit(0)

    def shifts(key: str, left: str, prior: int, name: str) -> DataFrame:
        return shifted.groupBy(key).agg((F.sum(left) / (F.count("*") + prior)).alias(name))

    shifted = rated.withColumn("left", F.col("rating") - mean)
    items = shifts("item_id", "left", ITEM_PRIOR, "of_item")
    shifted = R.broadcast_lookup(shifted, items, "item_id", "of_item").withColumn("left", F.col("left") - F.col("of_item"))
    users = shifts("user_id", "left", USER_PRIOR, "of_user")
    known = R.broadcast_lookup(wanted, items, "item_id", "of_item").join(users, "user_id", "left")
    stars = mean + F.coalesce("of_item", F.lit(0.0)) + F.coalesce("of_user", F.lit(0.0))
    return known.select("user_id", "item_id", F.greatest(F.lit(1.0), F.least(F.lit(5.0), stars)).alias("predicted"))


def predict_ratings(spark: SparkSession, data_dir: str, cut: int = CUT) -> DataFrame:
    """Expected stars of every later (user, item), learned from earlier ratings."""
    past, future = _before_and_after(spark, data_dir, cut)
    return predict_stars(past, future.select("user_id", "item_id").distinct())
