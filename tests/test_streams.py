"""Streaming pipelines: stop and resume on one checkpoint, replayed
micro-batches, independent readers, and equality with the batch answer."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import uuid

from kestrel.operators.extract import STORED_USER_FIELDS
from kestrel.operators.records import compact_records, keyed_records
from kestrel.sources.readers import RECORD_SCHEMA, read_records
from kestrel.streaming import streams as ST
from kestrel.streaming.appended import row_folders

T0 = dt.datetime(2024, 3, 1)


def land(spark, folder, rows, topic="t", partition=0):
    """Append one file of records to a landing folder."""
    land_rows(spark, rows, topic, partition).coalesce(1).write.mode("append").parquet(folder)


def land_rows(spark, rows, topic="t", partition=0):
    out = [(None if k is None else bytearray(k.encode()), None if v is None else bytearray(v.encode()),
            topic, partition, o, T0 + dt.timedelta(seconds=o), 0) for o, k, v in rows]
    return spark.createDataFrame(out, RECORD_SCHEMA)


def stream_of(spark, folder):
    return read_records(spark, folder, streaming=True, max_files_per_trigger=1)


def batch_of(spark, folder):
    return read_records(spark, folder)


def test_compaction_stream_survives_restart_and_replay(spark, scratch_dir):
    landing, table, ckpt = (os.path.join(scratch_dir, n) for n in ("landing", "table", "ckpt"))
    land(spark, landing, [(0, "a", "1"), (1, "b", "2")])
    land(spark, landing, [(2, "a", "3")])
    ST.compact_stream(stream_of(spark, landing), table, ckpt, topic="t")
    first = {(r.key, r.value) for r in ST.read_compacted(spark, table).collect()}
    assert first == {("a", "3"), ("b", "2")}
    # more input arrives; the query resumes from its checkpoint
    land(spark, landing, [(3, "b", None), (4, "c", "4")])
    ST.compact_stream(stream_of(spark, landing), table, ckpt, topic="t")
    live = {(r.key, r.value) for r in ST.read_compacted(spark, table).collect()}
    batch = {(r.key, r.value) for r in compact_records(batch_of(spark, landing), "t").collect()}
    assert live == batch == {("a", "3"), ("c", "4")}
    # files that the sink's log doesn't hold, as a failed write leaves them, are never read
    stray = keyed_records(land_rows(spark, [(9, "z", "stray")]), "t")
    stray.write.mode("append").parquet(row_folders(spark, table)[0])
    assert {(r.key, r.value) for r in ST.read_compacted(spark, table).collect()} == batch
    # folding leaves the view unchanged, also after more input
    assert [ST.fold_compacted(spark, table) for _ in range(2)] == [1, 2]
    assert {(r.key, r.value) for r in ST.read_compacted(spark, table).collect()} == batch
    land(spark, landing, [(5, "c", None), (6, "a", "5")])
    ST.compact_stream(stream_of(spark, landing), table, ckpt, topic="t")
    assert {(r.key, r.value) for r in ST.read_compacted(spark, table).collect()} == {("a", "5")}


def test_mirror_has_each_record_once_for_each_reader(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    land(spark, landing, [(i, None, f"v{i}") for i in range(5)])
    ST.mirror_records(stream_of(spark, landing), os.path.join(scratch_dir, "a"), os.path.join(scratch_dir, "ca"))
    land(spark, landing, [(i, None, f"v{i}") for i in range(5, 8)])
    ST.mirror_records(stream_of(spark, landing), os.path.join(scratch_dir, "a"), os.path.join(scratch_dir, "ca"))
    ST.mirror_records(stream_of(spark, landing), os.path.join(scratch_dir, "b"), os.path.join(scratch_dir, "cb"))
    for reader in ("a", "b"):
        offsets = sorted(r.offset for r in spark.read.parquet(os.path.join(scratch_dir, reader)).collect())
        assert offsets == list(range(8))


def user(uid, email, extra=""):
    # made-up user message for the test
    return ('{"id": ' + ("null" if uid is None else f'"{uid}"') + ', "first_name": "F", "last_name": "L", '
            '"gender": "x", "address": "A", "post_code": 123, "email": "' + email + '", "username": "u", '
            '"dob": "d", "registered_date": "r", "phone": "p", "picture": "q"' + extra + "}")


def test_user_upsert_keeps_latest_and_sets_bad_records_aside(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    land(spark, landing, [(0, None, user("u1", "old@x")), (1, None, user("u2", "b@x")), (2, None, "{trunc")])
    ns = "users_case"
    base = os.path.join(scratch_dir, "users")
    ST.ingest_users(stream_of(spark, landing), ns, f"{base}/ks", f"{base}/ckpt")
    land(spark, landing, [(3, None, user("u1", "new@x")), (4, None, user("u2", "b@x")), (5, None, user(None, "n"))])
    ST.ingest_users(stream_of(spark, landing), ns, f"{base}/ks", f"{base}/ckpt")
    table = {r.id: (r.email, r.post_code) for r in ST.read_users(spark, ns).collect()}
    assert table == {"u1": ("new@x", "123"), "u2": ("b@x", "123")}
    ST.fold_users(spark, ns)
    land(spark, landing, [(6, None, user("u2", "c@x"))])
    ST.ingest_users(stream_of(spark, landing), ns, f"{base}/ks", f"{base}/ckpt")
    table = {r.id: r.email for r in ST.read_users(spark, ns).collect()}
    assert table == {"u1": "new@x", "u2": "c@x"}
    dead = sorted((r.offset, r.error) for r in ST.read_dead_letters(spark, ST.user_table(spark, ns)).collect())
    assert dead == [(2, "malformed"), (5, "null_id")]
    spark.sql(f"DROP NAMESPACE {ns} CASCADE")


def test_change_index_holds_each_document_once(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    event = '{"id": 1, "type": "edit"}'
    envelope = '{"schema": {}, "payload": "' + event.replace('"', '\\"') + '"}'
    land(spark, landing, [(0, None, envelope), (1, None, "{broken"), (2, None, event)], topic="changes")
    base = os.path.join(scratch_dir, "ix")
    for _ in range(2):
        ST.index_change_events(stream_of(spark, landing), f"{base}/index", f"{base}/ckpt")
    docs = [(r.doc_id, r.body) for r in ST.read_index(spark, f"{base}/index").collect()]
    assert docs == [("changes+0+0", event)]
    dead = sorted((r.offset, r.error) for r in ST.read_dead_letters(spark, f"{base}/index").collect())
    assert dead == [(1, "not_json"), (2, "no_envelope")]


def test_generic_upsert_keeps_greatest_order(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    schema = "k string, v string, ts bigint"
    spark.createDataFrame([("a", "1", 1), ("b", "2", 1)], schema).coalesce(1).write.parquet(landing, mode="append")
    spark.createDataFrame([("a", "old", 0), ("a", "3", 5)], schema).coalesce(1).write.parquet(landing, mode="append")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(landing)
    folder, ckpt = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "c")
    ST.upsert_stream(stream, folder, ckpt)
    got = {r.k: r.v for r in ST.read_upserted(spark, folder, ["k"], ["ts"]).collect()}
    assert got == {"a": "3", "b": "2"}


def test_compaction_stream_equals_batch_for_any_split(spark, scratch_dir):
    rng = random.Random(21)
    for trial in range(3):
        rows = [(i, rng.choice(["a", "b", "c", "hot", "hot"]), rng.choice([None, "1", "2", "3"]))
                for i in range(rng.randrange(5, 25))]
        cuts = sorted(rng.sample(range(1, len(rows)), k=min(2, len(rows) - 1)))
        pieces = [rows[i:j] for i, j in zip([0, *cuts], [*cuts, len(rows)])]
        base = os.path.join(scratch_dir, f"trial{trial}")
        landing, table, ckpt = (os.path.join(base, n) for n in ("landing", "table", "ckpt"))
        for piece in pieces:
            land(spark, landing, piece)
            ST.compact_stream(stream_of(spark, landing), table, ckpt, topic="t")
        live = {(r.key, r.value) for r in ST.read_compacted(spark, table).collect()}
        batch = {(r.key, r.value) for r in compact_records(batch_of(spark, landing), "t").collect()}
        assert live == batch


def test_new_checkpoints_on_one_sink_lose_nothing(spark, scratch_dir):
    schema = "k string, v int, n int"
    table = f"{scratch_dir}/table"
    for run, keys in enumerate(["ab", "cd", "e"]):
        source = f"{scratch_dir}/in-{run}"
        spark.createDataFrame([(k, run, run) for k in keys], schema).write.parquet(source)
        ST.upsert_stream(spark.readStream.schema(schema).parquet(source), table, f"{scratch_dir}/checkpoint-{run}")
        if run == 1:
            ST.fold_upserted(spark, table, ["k"], ["n"])
    assert sorted(r["k"] for r in ST.read_upserted(spark, table, ["k"], ["n"]).collect()) == list("abcde")


def _message(number, name):
    """A user message made up for the test."""
    fields = {field: None for field in STORED_USER_FIELDS} | {"id": str(number), "first_name": name}
    return json.dumps(fields)


def test_sql_clients_see_the_user_table(spark, scratch_dir):
    namespace = f"users_{uuid.uuid4().hex[:8]}"
    landing = f"{scratch_dir}/landing"
    for run, rows in enumerate([[(0, None, _message(1, "a")), (1, None, _message(2, "b"))],
                                [(2, None, _message(1, "c"))], [(3, None, _message(3, "d")), (4, None, "{")]]):
        land(spark, landing, rows)
        ST.ingest_users(stream_of(spark, landing), namespace, f"{scratch_dir}/keyspace",
                        f"{scratch_dir}/checkpoint-{run // 2}")
        by_sql = spark.sql(f"SELECT * FROM `{namespace}`.`users`").collect()
        assert sorted(by_sql) == sorted(ST.read_users(spark, namespace).collect())
        if run == 1:
            ST.fold_users(spark, namespace)
    assert {(r.id, r.first_name) for r in by_sql} == {("1", "c"), ("2", "b"), ("3", "d")}


def test_activity_counts_late_events_and_odd_values(spark, scratch_dir):
    def change(**event):
        return json.dumps({"payload": json.dumps(event)})

    landing, table = f"{scratch_dir}/landing", f"{scratch_dir}/table"
    parts = [[(0, None, change(wiki="a", timestamp=7300, bot=True, length={"new": 5})), (1, None, "no json")],
             [(2, None, change(wiki="a", timestamp=7200, length={"new": 1, "old": 4})),
              (3, None, change(timestamp=10**15)), (4, None, change(wiki="a", timestamp=3599, length={"old": 9}))],
             [(5 + i, None, change(wiki="b", timestamp=0, length={"new": 9 * 10**18})) for i in range(2)],
             [(7, None, change(wiki="c", timestamp=0, length={"new": 9 * 10**18, "old": -9 * 10**18})),
              (8, None, change(wiki="c", timestamp=0, length={"new": 0, "old": 9 * 10**18}))]]
    for part in parts:
        land(spark, landing, part)
        ST.count_activity(stream_of(spark, landing), table, f"{scratch_dir}/checkpoint")
        ST.fold_activity(spark, table)
    got = {(r.wiki, r.second, r.changes, r.bot_changes, r.bytes_added) for r in ST.read_activity(spark, table).selectExpr(
        "*", "unix_seconds(hour_start) AS second").collect()}
    assert got == {("a", 7200, 2, 1, 2), (None, None, 1, 0, 0), ("a", 0, 1, 0, 0), ("b", 0, 2, 0, None),
                   ("c", 0, 2, 0, 9 * 10**18)}
