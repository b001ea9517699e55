"""Record-log operators on small made-up logs."""

from __future__ import annotations

import datetime as dt

from kestrel.operators import records as REC
from kestrel.sources.readers import RECORD_SCHEMA

T0 = dt.datetime(2024, 3, 1)


def log(spark, rows, topic="t", partition=0):
    out = []
    for offset, key, value in rows:
        out.append((None if key is None else bytearray(key.encode()),
                    None if value is None else bytearray(value.encode()),
                    topic, partition, offset, T0 + dt.timedelta(seconds=offset), 0))
    return spark.createDataFrame(out, RECORD_SCHEMA)


def test_compaction_applies_deletes(spark):
    records = log(spark, [(0, "a", "1"), (1, "b", "2"), (2, "a", "3"), (3, "b", None), (4, "c", "4")])
    got = {(r.key, r.value) for r in REC.compact_records(records, "t").collect()}
    assert got == {("a", "3"), ("c", "4")}
    kept = {(r.key, r.value) for r in REC.compact_records(records, "t", drop_tombstones=False).collect()}
    assert kept == {("a", "3"), ("b", None), ("c", "4")}


def test_compaction_is_idempotent_and_ignores_timestamps(spark):
    rows = [(0, "a", "old"), (5, "a", "new"), (3, "k", "x")]
    records = log(spark, rows)
    # a late record: higher offset, earlier timestamp
    records = records.union(spark.createDataFrame(
        [(bytearray(b"k"), bytearray(b"late"), "t", 0, 9, T0, 0)], RECORD_SCHEMA))
    once = REC.compact_records(records, "t")
    assert {(r.key, r.value) for r in once.collect()} == {("a", "new"), ("k", "late")}
    again = log(spark, [(r.offset, r.key, r.value) for r in once.collect()])
    assert {(r.key, r.value) for r in REC.compact_records(again, "t").collect()} == {("a", "new"), ("k", "late")}


def commits(spark, entries):
    rows = []
    for i, (group, topic, partition, offset) in enumerate(entries):
        key = f'{{"group": "{group}", "topic": "{topic}", "partition": {partition}}}'
        rows.append((bytearray(key.encode()), bytearray(f'{{"offset": {offset}}}'.encode()),
                     "__consumer_offsets", 0, i, T0, 0))
    rows.append((bytearray(b"not json"), bytearray(b"{}"), "__consumer_offsets", 0, len(rows), T0, 0))
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_replay_and_lag(spark):
    data = log(spark, [(i, None, f"v{i}") for i in range(10)], topic="events")
    c = commits(spark, [("g", "events", 0, 3), ("g", "events", 0, 7)])
    records = data.unionByName(c)
    won = REC.winning_commits(records, "g")
    assert [(r.partition, r.committed) for r in won.collect()] == [(0, 7)]
    replay = REC.replay_records(records, won, "events")
    assert sorted(r.offset for r in replay.collect()) == [7, 8, 9]
    lag = REC.consumer_lag(records, REC.winning_commits(records)).collect()
    assert [(r.committed, r.end_offset, r.lag) for r in lag] == [(7, 10, 3)]


def test_replay_without_commit_reads_from_start(spark):
    data = log(spark, [(i, None, "v") for i in range(3)], topic="events")
    won = REC.winning_commits(data, "g")
    assert REC.replay_records(data, won, "events").count() == 3


def test_schema_evolution_defaults(spark):
    values = ['{"f1":"p"}', '{"f1":"q","f2":7}', '{"f1":"r","f2":null}', '{"f2":1}', '{"f1":5}',
              '{"f1":"s","f2":3.5}', '{"f1":"t","f2":99999999999}', "broken", '["f1"]', '{"f1":"a","x":1,"x":2}',
              '{"f1":"b"} junk', '{"f1":null}', '{"f1":{"f1":"c"}}', '{"f1":"d","f2":"7"}']
    records = log(spark, [(i, None, v) for i, v in enumerate(values)])
    got = [(r.f1, r.f2) for r in REC.evolve_schema(records, {"f1": ("string", None), "f2": ("int", 0)},
                                                     required=("f1",)).orderBy("offset").collect()]
    assert got == [("p", 0), ("q", 7), ("a", 0)]


def test_partition_profile(spark):
    records = log(spark, [(0, "a", "1"), (1, "a", "2"), (2, "b", "3")])
    prof = REC.partition_profile(records).first()
    assert (prof.n, prof.min_offset, prof.max_offset) == (3, 0, 2)
    by_key = {(r.key, r.n) for r in REC.partition_profile(records, by_key=True).collect()}
    assert by_key == {("a", 2), ("b", 1)}


def test_split_values(spark):
    records = log(spark, [(0, "k", "name=12=3"), (1, "k", "plain")])
    got = [(r.name, r.amount) for r in REC.split_values(records).orderBy("offset").collect()]
    assert got == [("name", "12=3"), ("plain", None)]


def test_lag_is_null_for_a_partition_without_records(spark):
    data = log(spark, [(i, None, "v") for i in range(4)], topic="events")
    c = commits(spark, [("g", "events", 0, 2), ("g", "events", 5, 1)])
    # made-up broken commits for the test: a value that is not JSON and an offset that is text
    broken = spark.createDataFrame([
        (bytearray(b'{"group": "g", "topic": "events", "partition": 0}'), bytearray(b"oops"),
         "__consumer_offsets", 0, 50, T0, 0),
        (bytearray(b'{"group": "g", "topic": "events", "partition": 0}'), bytearray(b'{"offset": "x"}'),
         "__consumer_offsets", 0, 51, T0, 0),
        (bytearray(b'{"group": "g", "topic": "events", "partition": 0}'), bytearray(b'{"offset": 9} junk'),
         "__consumer_offsets", 0, 52, T0, 0)], RECORD_SCHEMA)
    lag = {r.partition: (r.committed, r.end_offset, r.lag)
           for r in REC.consumer_lag(data.unionByName(c).unionByName(broken),
                                     REC.winning_commits(data.unionByName(c).unionByName(broken))).collect()}
    assert lag == {0: (2, 4, 2), 5: (1, None, None)}
