"""General operators on small hand-made tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from kestrel.operators import relational as R
from kestrel.plans.people import age_profile_of


def people(spark):
    rows = [(1, "Ana", 20, 10), (2, "Bo", 20, 5), (3, "Cy", None, 7), (3, "Cy", None, 7), (4, "Di", 35, 0)]
    return spark.createDataFrame(rows, "id bigint, name string, age int, friends int")


def test_aggregates_keep_null_keys(spark):
    df = people(spark)
    assert {r.age: r.n for r in R.count_by(df, "age").collect()} == {20: 2, None: 2, 35: 1}
    assert {r.age: r.avg for r in R.avg_by(df, "age", "friends").collect()} == {20: 7.5, None: 7.0, 35: 0.0}
    assert {r.age: r.friends for r in R.sum_by(df, "age", "friends").collect()} == {20: 15, None: 14, 35: 0}
    assert {r.age: r.friends for r in R.min_by_key(df, "age", "friends").collect()}[20] == 5
    assert {r.age: r.friends for r in R.max_by_key(df, "age", "friends").collect()}[20] == 10
    assert R.distinct_rows(df).count() == 4 and R.count_rows(df).first().n == 5


def test_filters(spark):
    df = people(spark)
    assert sorted(r.id for r in R.filter_compare(df, "age", "<", 21).collect()) == [1, 2]
    assert sorted(r.id for r in R.filter_between(df, "age", 21, None).collect()) == [4]
    assert R.filter_contains(df, "name", "y").count() == 2
    words = spark.createDataFrame([("a",), ("",), ("b",)], "w string")
    assert R.drop_empty(words, "w").count() == 2
    assert [tuple(r) for r in R.lookup_by_key(df, "id", 4, ["name"]).collect()] == [("Di",)]


def test_ordering(spark):
    df = people(spark)
    assert [r.id for r in R.sort_rows(df, [F.col("friends").desc(), F.col("id")]).collect()] == [1, 3, 3, 2, 4]
    assert [r.id for r in R.top_k(df, [F.col("friends").desc(), F.col("id")], 2).collect()] == [1, 3]
    assert R.extreme_row(df, "friends", "id", largest=False).first().id == 4
    assert [r.id for r in R.first_rows(df, ["id"], 2).collect()] == [1, 2]
    top = R.top_k_per_group(df, "age", [F.col("friends").desc()], 1).collect()
    assert {r.age: r.id for r in top} == {20: 1, None: 3, 35: 4}


def test_joins(spark):
    df = people(spark)
    names = spark.createDataFrame([("1", "one"), ("4", "four")], "key string, label string")
    joined = R.join_names(df.select("id"), names, "id", names_key="key")
    assert sorted((r.id, r.label) for r in joined.collect()) == [(1, "one"), (4, "four")]
    lowest = R.rows_at_minimum(df, "friends").collect()
    assert [r.id for r in lowest] == [4]
    dim = spark.createDataFrame([(1, "x"), (2, "y")], "id bigint, tag string")
    tagged = {r.id: r.tag for r in R.broadcast_lookup(df, dim, "id", "tag").collect()}
    assert tagged == {1: "x", 2: "y", 3: None, 4: None}
    few = R.attach_to_few(df.select("id").distinct().filter("id <= 2"), dim, "id", "tag")
    assert sorted(tuple(r) for r in few.collect()) == [(1, "x"), (2, "y")]


def test_window_sum_counts_peers_together(spark):
    df = spark.createDataFrame([("m", 1, 10), ("m", 1, 5), ("m", 2, 7), ("n", 1, 1)], "g string, d int, v int")
    got = sorted(tuple(r) for r in R.window_sum(df, "g", "d", "v").collect())
    assert got == [("m", 1, 5, 15), ("m", 1, 10, 15), ("m", 2, 7, 22), ("n", 1, 1, 1)]


def test_udf_and_explode(spark):
    df = spark.createDataFrame([("a b",), ("c",)], "t string")
    upper = R.map_with_udf(df, "t", lambda s: s.upper())
    assert sorted(r.t for r in upper.collect()) == ["A B", "C"]
    words = R.explode_tokens(df, F.split("t", " "), "word")
    assert sorted(r.word for r in words.collect()) == ["a", "b", "c"]
    derived = R.derive_columns(df, {"n": F.length("t")})
    assert sorted(r.n for r in derived.collect()) == [1, 3]


def test_age_band_excludes_null_ages(spark):
    df = people(spark)
    assert {r.age: r.n for r in age_profile_of(df, 13, 20).collect()} == {20: 2}
    assert {r.age: r.n for r in age_profile_of(df).collect()} == {20: 2, None: 2, 35: 1}


def test_udf_with_a_broadcast_lookup(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "id bigint")
    named = R.map_with_udf(df, "id", lambda v, names: names.get(v), name="title", lookup={1: "one", 2: "two"})
    assert sorted((r.id, r.title) for r in named.collect()) == [(1, "one"), (2, "two"), (3, None)]
