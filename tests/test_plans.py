"""Plan shapes that matter at scale: filters and column pruning reach the
Parquet scan, dimension joins broadcast only bounded sides, and Python runs
only where HTML must be parsed."""

from __future__ import annotations

import uuid
from decimal import Decimal

from pyspark.sql import functions as F

from kestrel.operators import graph as G
from kestrel.plans import changes, ratings, sales, topics, users, weather


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_measure_filter_and_columns_reach_the_scan(spark, sf_mid):
    p = plan(weather.station_min_temperature(spark, sf_mid))
    assert "PushedFilters: [IsNotNull(measure_type), EqualTo(measure_type,TMIN)]" in p
    assert "ReadSchema: struct<station_id:string,measure_type:string,temperature:float>" in p


def test_topic_filter_reaches_the_scan(spark, sf_mid):
    assert "EqualTo(topic,compacted_log)" in plan(topics.compact_latest(spark, sf_mid))


def test_title_lookup_prunes_to_one_key(spark, sf_mid):
    p = plan(ratings.item_title_lookup(spark, sf_mid))
    assert "EqualTo(item_id,17)" in p and "release_date" not in p


def test_top_k_then_title_join_never_sorts_everything(spark, sf_mid):
    p = plan(ratings.popular_items(spark, sf_mid))
    assert "TakeOrderedAndProject" in p and "BroadcastHashJoin" in p


def test_search_levels_never_shuffle_the_edge_table(spark, sf_mid):
    edges = G.parse_adjacency(spark.read.parquet(f"{sf_mid}/hero_lines.parquet").select("value"))
    name = f"kestrel_edges_case_{uuid.uuid4().hex[:8]}"
    weighted = G.bucketed_by_source(G.edge_multiset(edges), name)
    frontier = spark.range(50).select(F.col("id").cast("bigint").alias("id"))
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        p = plan(G.expand_frontier(frontier, weighted, frontier))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    scan = [line for line in p.splitlines() if name in line][0]
    assert "Bucketed: true" in scan
    exchanged = [line for line in p.splitlines() if "Exchange hashpartitioning" in line]
    assert not any("src" in line for line in exchanged)


def test_compaction_combines_before_the_shuffle(spark, sf_mid):
    p = plan(topics.compact_latest(spark, sf_mid))
    assert "partial_max_by" in p


def test_running_total_broadcasts_day_totals_only(spark):
    rows = [(i, Decimal("1.00"), f"{1 + i % 28:02d}-Mar") for i in range(200)]
    revenue = spark.createDataFrame(rows, "order_key bigint, revenue decimal(18,2), day_month string")
    p = plan(sales.running_revenue(revenue))
    assert "BroadcastHashJoin" in p and "BroadcastExchange" in p
    window_lines = [line for line in p.splitlines() if "Window [" in line]
    assert window_lines and all("day_total" in line for line in window_lines)


def test_dead_letter_jobs_parse_each_record_once(spark, sf_mid):
    for job, most in ((users.api_dead_letters, 6), (changes.change_dead_letters, 3), (users.user_dead_letters, 1)):
        optimized = job(spark, sf_mid)._jdf.queryExecution().optimizedPlan().toString()
        assert 0 < optimized.count("from_json") <= most, optimized
