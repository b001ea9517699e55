"""Jobs over the landed record log (the columns a broker source delivers):
console-style decoding, compaction, replay from commits, consumer lag,
partition profiles, value splitting, schema evolution and document export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import records as REC
from kestrel.session import fresh_dir
from kestrel.sources import sinks
from kestrel.tables import read_table


def _records(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "topic_records")


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with key and value as text."""
    return REC.decode_records(_records(spark, data_dir))


def compact_latest(spark: SparkSession, data_dir: str, topic: str = "compacted_log") -> DataFrame:
    """The latest live value per key of a keyed topic, deletes applied."""
    return REC.compact_records(_records(spark, data_dir), topic)


def compact_keep_tombstones(spark: SparkSession, data_dir: str, topic: str = "compacted_log") -> DataFrame:
    """The latest record per key of a keyed topic, deletes kept as rows."""
    return REC.compact_records(_records(spark, data_dir), topic, drop_tombstones=False)


def replay_from_commits(spark: SparkSession, data_dir: str, group: str = "ingest-users",
                        topic: str = "users_created") -> DataFrame:
    """Records of ``topic`` from the group's committed position per partition."""
    records = _records(spark, data_dir)
    commits = REC.winning_commits(records, group).filter(F.col("topic") == topic)
    replay = REC.replay_records(records, commits, topic)
    return replay.select("partition", "offset", "timestamp", F.make_valid_utf8(F.col("value").cast("string")).alias("value"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committed offset, end offset and lag per group and partition."""
    records = _records(spark, data_dir)
    return REC.consumer_lag(records, REC.winning_commits(records))


def partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record count, offset range and time range per topic partition."""
    return REC.partition_profile(_records(spark, data_dir))


def key_partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record count and offset range per key and partition."""
    return REC.partition_profile(_records(spark, data_dir), by_key=True)


def split_log_values(spark: SparkSession, data_dir: str, topic: str = "compacted_log") -> DataFrame:
    """Keyed log values split at the first ``=`` into a name and an amount."""
    rows = _records(spark, data_dir).filter((F.col("topic") == topic) & F.col("value").isNotNull())
    return REC.split_values(rows, "=")


#: The newest schema of the versioned topic: field -> (type, default).
VERSIONED_FIELDS = {"f1": ("string", None), "f2": ("int", 0)}


def evolve_schema_versions(spark: SparkSession, data_dir: str, topic: str = "schema_versions") -> DataFrame:
    """Version-1 and version-2 records read under the version-2 schema."""
    rows = _records(spark, data_dir).filter(F.col("topic") == topic)
    return REC.evolve_schema(rows, VERSIONED_FIELDS, required=("f1",))


def export_documents(spark: SparkSession, data_dir: str, topic: str = "users_created",
                     target: str | None = None) -> DataFrame:
    """Write the topic's well-formed records as search-index documents and
    return what the export folder holds."""
    target = target or fresh_dir(spark, "documents")
    sinks.export_documents(_records(spark, data_dir).filter(F.col("topic") == topic), target)
    return sinks.read_documents(spark, target)


DECODE_RECORDS_SQL = """
SELECT topic, "partition", "offset", "timestamp", decode(key) AS key, decode(value) AS value
FROM topic_records
"""

_COMPACT = """
WITH r AS (SELECT topic, "partition", decode(key) AS key, decode(value) AS value, "offset", "timestamp"
           FROM topic_records WHERE topic = 'compacted_log' AND key IS NOT NULL),
l AS (SELECT *, row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS rk FROM r)
SELECT topic, "partition", key, value, "offset", "timestamp" FROM l WHERE rk = 1
"""

COMPACT_LATEST_SQL = _COMPACT + " AND value IS NOT NULL"
COMPACT_KEEP_TOMBSTONES_SQL = _COMPACT

_COMMITS = """
WITH c AS (
  SELECT json_extract_string(decode(key), '$.group') AS group_id,
         json_extract_string(decode(key), '$.topic') AS topic,
         TRY_CAST(json_extract(decode(key), '$.partition') AS INTEGER) AS "partition",
         TRY_CAST(json_extract(decode(value), '$.offset') AS BIGINT) AS committed, "offset"
  FROM topic_records WHERE topic = '__consumer_offsets'),
w AS (SELECT group_id, topic, "partition", arg_max(committed, "offset") AS committed FROM c
      WHERE group_id IS NOT NULL AND topic IS NOT NULL AND "partition" IS NOT NULL AND committed IS NOT NULL
      GROUP BY ALL)
"""

REPLAY_FROM_COMMITS_SQL = _COMMITS + """
SELECT r."partition", r."offset", r."timestamp", decode(r.value) AS value
FROM topic_records r LEFT JOIN (SELECT * FROM w WHERE group_id = 'ingest-users' AND topic = 'users_created') w
  ON w."partition" = r."partition"
WHERE r.topic = 'users_created' AND (w.committed IS NULL OR r."offset" >= w.committed)
"""

CONSUMER_LAG_SQL = _COMMITS + """
, e AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM topic_records GROUP BY ALL)
SELECT w.group_id, w.topic, w."partition", w.committed, e.end_offset, e.end_offset - w.committed AS lag
FROM w LEFT JOIN e ON e.topic = w.topic AND e."partition" = w."partition"
"""

PARTITION_PROFILE_SQL = """
SELECT topic, "partition", count(*) AS n, min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM topic_records GROUP BY ALL
"""

KEY_PARTITION_PROFILE_SQL = """
SELECT topic, "partition", decode(key) AS key, count(*) AS n, min("offset") AS min_offset,
       max("offset") AS max_offset
FROM topic_records WHERE key IS NOT NULL GROUP BY ALL
"""

SPLIT_LOG_VALUES_SQL = """
SELECT "partition", "offset", decode(key) AS key,
       CASE WHEN strpos(decode(value), '=') > 0
            THEN substr(decode(value), 1, strpos(decode(value), '=') - 1)
            ELSE decode(value) END AS name,
       CASE WHEN strpos(decode(value), '=') > 0
            THEN substr(decode(value), strpos(decode(value), '=') + 1) END AS amount
FROM topic_records WHERE topic = 'compacted_log' AND value IS NOT NULL
"""

EXPORT_DOCUMENTS_SQL = """
SELECT concat(topic, '+', "partition", '+', "offset") AS doc_id, decode(value) AS body
FROM topic_records
WHERE topic = 'users_created'
  AND coalesce(CASE WHEN json_valid(decode(value)) THEN json_type(decode(value)) = 'OBJECT' END, false)
"""

EVOLVE_SCHEMA_VERSIONS_SQL = """
WITH r AS (SELECT "partition", "offset", decode(value) AS text FROM topic_records WHERE topic = 'schema_versions'),
o AS (SELECT *, CASE WHEN json_valid(text) AND json_type(text) = 'OBJECT' THEN text END AS jt FROM r),
t AS (SELECT *, json_type(jt, '$.f1') AS k1, json_type(jt, '$.f2') AS k2 FROM o WHERE jt IS NOT NULL)
SELECT "partition", "offset", json_extract_string(jt, '$.f1') AS f1,
       CASE WHEN k2 IS NULL THEN 0 ELSE CAST(json_extract(jt, '$.f2') AS INTEGER) END AS f2
FROM t
WHERE k1 = 'VARCHAR'
  AND (k2 IS NULL OR (k2 IN ('BIGINT', 'UBIGINT')
       AND TRY_CAST(json_extract(jt, '$.f2') AS BIGINT) BETWEEN -2147483648 AND 2147483647))
"""
