"""Operators over record frames (key, value, topic, partition, offset,
timestamp): decoding, log compaction, replay from committed positions,
consumer lag, partition profiles and schema evolution.

They are plain DataFrame transforms, so the stateless ones serve batch and
streaming frames alike. Compaction is an aggregate (``max_by`` on the offset)
with a partial step per task, so a hot key that holds a large share of a
topic is reduced inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.records import is_json, json_keys, utf8_text
from kestrel.functions.text import split_key_value
from kestrel.functions.util import computed_once
from kestrel.operators.relational import fits_broadcast

COMMIT_KEY_SCHEMA = "group string, topic string, partition int"
COMMIT_VALUE_SCHEMA = "offset bigint, metadata string"


def decode_records(records: DataFrame) -> DataFrame:
    """Key and value as UTF-8 text (invalid bytes become U+FFFD) beside
    topic, partition, offset and timestamp; no row is dropped or merged."""
    return records.select("topic", "partition", "offset", "timestamp",
                          utf8_text("key").alias("key"), utf8_text("value").alias("value"))


def latest_per_key(records: DataFrame, keys: Sequence[str] = ("topic", "partition", "key"),
                   order: str = "offset", carry: Sequence[str] = ("value", "offset", "timestamp")) -> DataFrame:
    """The row with the highest ``order`` per key, tombstones included."""
    latest = F.max_by(F.struct(*carry), F.col(order)).alias("latest")
    return records.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"latest.{c}").alias(c) for c in carry])


def keyed_records(records: DataFrame, topic: str | None = "compacted_log") -> DataFrame:
    """The records of a topic that have a key, key and value as text."""
    rows = records if topic is None else records.filter(F.col("topic") == topic)
    return rows.filter(F.col("key").isNotNull()).select(
        "topic", "partition", utf8_text("key").alias("key"), utf8_text("value").alias("value"), "offset", "timestamp")


def compact_records(records: DataFrame, topic: str | None = "compacted_log",
                    drop_tombstones: bool = True) -> DataFrame:
    """Log compaction: per (topic, partition, key text) the value of the
    highest offset; a null value (tombstone) deletes the key when
    ``drop_tombstones`` is set, whatever came before. Timestamps play no part.
    Applying it again changes nothing."""
    latest = latest_per_key(keyed_records(records, topic))
    return latest.filter(F.col("value").isNotNull()) if drop_tombstones else latest


def winning_commits(records: DataFrame, group: str | None = None,
                    commit_topic: str = "__consumer_offsets") -> DataFrame:
    """``group_id, topic, partition, committed``: per (group, topic,
    partition) the commit record with the highest offset in the commit topic.
    Commits whose key or value does not parse are ignored."""
    raw = records.filter(F.col("topic") == commit_topic).select(
        utf8_text("key").alias("key"), utf8_text("value").alias("value"), "offset")
    raw = raw.select(F.when(is_json("key"), F.from_json("key", COMMIT_KEY_SCHEMA)).alias("k"),
                     F.when(is_json("value"), F.from_json("value", COMMIT_VALUE_SCHEMA)).alias("v"), "offset")
    valid = raw.filter(F.col("k.group").isNotNull() & F.col("k.topic").isNotNull()
                       & F.col("k.partition").isNotNull() & F.col("v.offset").isNotNull())
    if group is not None:
        valid = valid.filter(F.col("k.group") == group)
    return (valid.groupBy(F.col("k.group").alias("group_id"), F.col("k.topic").alias("topic"),
                          F.col("k.partition").alias("partition"))
            .agg(F.max_by(F.col("v.offset"), F.col("offset")).alias("committed")))


def _small(df: DataFrame) -> DataFrame:
    """Broadcast a metadata-sized side after checking its size."""
    return F.broadcast(df) if fits_broadcast(df) else df


def replay_records(records: DataFrame, commits: DataFrame, topic: str) -> DataFrame:
    """Records of ``topic`` from each partition's committed position onward;
    a partition without a commit is read from its start. ``commits`` holds
    ``partition, committed`` (one row per partition)."""
    rows = records.filter(F.col("topic") == topic)
    side = _small(commits.select("partition", "committed"))
    joined = rows.join(side, "partition", "left")
    return joined.filter(F.col("committed").isNull() | (F.col("offset") >= F.col("committed")))


def end_offsets(records: DataFrame) -> DataFrame:
    """``topic, partition, end_offset``: one past the highest offset."""
    return records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))


def consumer_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Per group and partition: committed offset, end offset and lag."""
    ends = end_offsets(records)
    return (commits.join(ends, ["topic", "partition"], "left")
            .select("group_id", "topic", "partition", "committed", "end_offset",
                    (F.col("end_offset") - F.col("committed")).alias("lag")))


def partition_profile(records: DataFrame, by_key: bool = False) -> DataFrame:
    """Where records landed: count and offset range per topic partition (with
    the time range), or per key and partition."""
    if by_key:
        rows = records.filter(F.col("key").isNotNull()).withColumn("key", utf8_text("key"))
        return rows.groupBy("topic", "partition", "key").agg(
            F.count(F.lit(1)).alias("n"), F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"))
    return records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n"), F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))


def split_values(records: DataFrame, sep: str = "=") -> DataFrame:
    """Key and value text with the value split at the first ``sep`` into a
    name and an amount (null without a separator)."""
    name, amount = split_key_value(utf8_text("value"), sep)
    return records.select("partition", "offset", utf8_text("key").alias("key"),
                          name.alias("name"), amount.alias("amount"))


_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def evolve_schema(records: DataFrame, fields: Mapping[str, tuple[str, object]],
                  required: Sequence[str]) -> DataFrame:
    """Read JSON values written under older schema versions with the newest.

    ``fields`` maps each field to ``(type, default)``; ``required`` fields
    must be present. A value is kept when it is a JSON object, every required
    field is present with a JSON value of its type, and every optional field
    is absent or holds a JSON value of its type (integers must be JSON
    integers in range; JSON null is not a value). An absent optional field
    takes its default. Records in the old shape and the new one come out with
    the same columns. Other fields don't matter, nor do names among them that
    occur twice.
    """
    rows = records.select("partition", "offset", utf8_text("value").alias("text"))
    # Fields are read one by one, as a whole object with a repeated name has no variant.
    values = F.from_json("text", ", ".join(f"`{name}` variant" for name in fields))
    rows = rows.select("partition", "offset", json_keys("text").alias("keys"), computed_once(values).alias("v"))
    ok = F.col("keys").isNotNull()
    out = []
    for name, (typ, default) in fields.items():
        field = F.col("v")[name]
        kind, value = F.schema_of_variant(field), F.try_variant_get(field, "$", typ)
        present = F.array_contains("keys", F.lit(name))
        typed = kind == "STRING" if typ == "string" else kind.isin(*_INTEGER_KINDS) & value.isNotNull()
        typed = F.coalesce(typed, F.lit(False))
        ok = ok & (present & typed if name in required else ~present | typed)
        out.append(F.when(present, value).otherwise(F.lit(default).cast(typ)).alias(name))
    return rows.filter(F.coalesce(ok, F.lit(False))).select("partition", "offset", *out)
