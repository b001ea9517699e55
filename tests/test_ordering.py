"""Running totals over a whole table equal plain sums, however the rows are spread."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from kestrel.operators.ordering import running_totals


def test_running_totals_equal_plain_sums(spark):
    draw = random.Random(2)
    rows = [(i, draw.randint(-5, 5), draw.choice([None, 1, 2, -3])) for i in range(3000)]
    df = spark.createDataFrame(rows, "id int, size int, amount int").repartition(7)
    found = running_totals(df, [F.desc("size"), F.asc("id")], {"position": F.lit(1), "sum": F.col("amount")}).collect()
    total = 0
    for position, (row, own) in enumerate(zip(sorted(found, key=lambda r: r["position"]),
                                              sorted(rows, key=lambda r: (-r[1], r[0]))), 1):
        total += own[2] or 0
        assert tuple(row) == (*own, position, total)
    assert len(found) == len(rows)
    assert running_totals(df.limit(0), ["id"], {"position": F.lit(1)}).count() == 0


def test_no_single_task_sorts_the_table(spark):
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        df = spark.range(10_000).withColumn("x", F.rand(1))
        found = running_totals(df, ["x", "id"], {"position": F.lit(1)})
        assert found.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 5000
    finally:
        spark.conf.set(coalesce, before)
