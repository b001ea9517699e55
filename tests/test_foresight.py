"""What earlier ratings tell about later ones, against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from kestrel.plans import foresight


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(8)
    found = [(draw.randint(1, 40), min(int(draw.expovariate(0.15)) + 1, 25), draw.choice([None, 1, 2, 3, 4, 5]), when)
             for when in range(600)]
    return found + found[:30]


def plain_lists(rows, similarity, k):
    """Strengths by user and item, and the item at each (user, position)."""
    scores = {}
    for one, other, score, _ in similarity.collect():
        scores[one, other] = scores[other, one] = score
    strengths, known = {}, {row[:2] for row in rows}
    for user, item, stars in rows:
        for one, other in scores if user is not None and stars is not None else ():
            if one == item and (user, other) not in known:
                strengths.setdefault(user, Counter())[other] += scores[one, other] * stars
    return strengths, {(user, place): item for user, own in strengths.items() for place, item in
                       enumerate(sorted(own, key=lambda item: (-round(own[item], 9), item))[:k], 1)}


def test_popular_hits_equal_plain_lists(spark, rows):
    past, later = [row for row in rows if row[3] < 400], [row for row in rows if row[3] >= 400]
    known, count = {}, Counter(row[1] for row in past)
    for user, item, *_ in past:
        known.setdefault(user, set()).add(item)
    new = {(user, item) for user, item, *_ in later if user in known and item not in known[user]} | {(1, 999)}
    order = sorted(count, key=lambda item: (-count[item], item))
    frames = (spark.createDataFrame([row[:2] for row in past], "user_id bigint, item_id bigint"),
              spark.createDataFrame(list(new), "user_id bigint, item_id bigint"))
    for k in (1, 5, 100):
        expected = {user: (len(offer), sum((user, item) in new for item in offer)) for user, own in known.items()
                    for offer in [[item for item in order if item not in own][:k]]}
        found = {row["user_id"]: (row["recommended"], row["hits"]) for row in foresight.popular_hits(*frames, k).collect()}
        assert found == expected


def test_predictions_beat_the_mean(spark, sf_mid):
    ratings = spark.read.parquet(f"{sf_mid}/ratings.parquet")
    mean = ratings.filter((F.col("rated_at") < foresight.CUT)).agg(F.avg("rating")).first()[0]
    predicted = foresight.predict_ratings(spark, sf_mid)
    assert predicted.count() == predicted.select("user_id", "item_id").distinct().count() > 0
    assert predicted.filter("predicted is null or predicted not between 1 and 5").count() == 0
    later = ratings.filter((F.col("rated_at") >= foresight.CUT) & F.col("rating").isNotNull())
    own, plain = later.join(predicted, ["user_id", "item_id"]).agg(
        F.avg(F.pow(F.col("rating") - F.col("predicted"), 2)), F.avg(F.pow(F.col("rating") - mean, 2))).first()
    assert own ** 0.5 <= 0.95 * plain ** 0.5
    nothing = ratings.filter("rating is null").select("user_id", "item_id", "rating")
    assert foresight.predict_stars(nothing, nothing).count() == 0


def test_quality_of_recommendations(spark, sf_mid):
    found = {row["method"]: row for row in foresight.recommendation_quality(spark, sf_mid, min_pairs=5).collect()}
    assert set(found) == {"similar", "popular"} and found["similar"]["users"] == found["popular"]["users"] > 0
    for row in found.values():
        assert 0 <= row["hits"] <= row["recommended"] <= 10 * row["users"]
        assert 0 <= row["hit_rate"] <= min(1, row["hits"] / row["users"])
