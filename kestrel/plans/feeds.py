"""Streaming jobs over the landed record log: mirroring every record to a
folder, keeping a compacted topic current, ingesting user messages into a
keyed table and indexing the change feed.

Each job reads ``topic_records`` as a stream (a broker topic in production;
the same code runs with ``read_records(fmt='kafka')``), runs until all
available input is processed, and returns what its sink then holds. Sinks,
dead-letter folders and checkpoints live in a fresh folder under the shared
folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import fresh_dir
from kestrel.sources.readers import read_records
from kestrel.streaming import changelog
from kestrel.streaming import streams as ST
from kestrel.tables import table_path


def record_stream(spark: SparkSession, data_dir: str, topic: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The record log of a data set folder as a stream, from the earliest record."""
    stream = read_records(spark, table_path(data_dir, "topic_records"), streaming=True,
                          max_files_per_trigger=max_files_per_trigger)
    return stream if topic is None else stream.filter(F.col("topic") == topic)


def mirror_topic_to_files(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Two independent readers, each with its own progress, copy every record
    into their own folder sink; returns the first sink's contents."""
    base = base or fresh_dir(spark, "mirror")
    for reader in ("a", "b"):
        ST.mirror_records(record_stream(spark, data_dir), f"{base}/sink-{reader}", f"{base}/checkpoint-{reader}")
    return spark.read.parquet(f"{base}/sink-a")


def compact_stream(spark: SparkSession, data_dir: str, topic: str = "compacted_log",
                   base: str | None = None) -> DataFrame:
    """The live compacted view of a keyed topic after the stream has caught up."""
    base = base or fresh_dir(spark, "compaction")
    ST.compact_stream(record_stream(spark, data_dir, topic), f"{base}/table", f"{base}/checkpoint", topic)
    return ST.read_compacted(spark, f"{base}/table")


def compaction_changes(spark: SparkSession, data_dir: str, topic: str = "compacted_log",
                       base: str | None = None) -> DataFrame:
    """Every insert, update and delete of the live view of a keyed topic."""
    base = base or fresh_dir(spark, "changes")
    changelog.log_changes(record_stream(spark, data_dir, topic), f"{base}/changes", f"{base}/checkpoint", topic)
    return changelog.read_changes(spark, f"{base}/changes")


COMPACTION_CHANGES_SQL = """
WITH r AS (
  SELECT topic, partition, "offset", timestamp, decode(key) AS key, decode(value) AS value,
         lag(decode(value)) OVER (PARTITION BY partition, key ORDER BY "offset") AS old_value
  FROM topic_records WHERE topic = 'compacted_log' AND key IS NOT NULL)
SELECT topic, partition, "offset", timestamp, key,
       CASE WHEN value IS NULL THEN 'delete' WHEN old_value IS NULL THEN 'insert' ELSE 'update' END AS change,
       old_value, value AS new_value
FROM r WHERE value IS NOT NULL OR old_value IS NOT NULL
"""


def ingest_user_stream(spark: SparkSession, data_dir: str, topic: str = "users_created",
                       base: str | None = None, namespace: str | None = None) -> DataFrame:
    """The user table after the users topic has been streamed into it."""
    base = base or fresh_dir(spark, "users")
    namespace = namespace or f"users_{uuid.uuid4().hex[:10]}"
    ST.ingest_users(record_stream(spark, data_dir, topic), namespace, f"{base}/keyspace", f"{base}/checkpoint")
    return ST.read_users(spark, namespace)


def index_change_events(spark: SparkSession, data_dir: str, topic: str = "page_changes",
                        base: str | None = None) -> DataFrame:
    """The document index after the change feed has been streamed into it."""
    base = base or fresh_dir(spark, "index")
    ST.index_change_events(record_stream(spark, data_dir, topic), f"{base}/index", f"{base}/checkpoint")
    return ST.read_index(spark, f"{base}/index")


def change_activity(spark: SparkSession, data_dir: str, topic: str = "page_changes",
                    base: str | None = None) -> DataFrame:
    """Hourly activity per wiki after the change feed has been streamed."""
    base = base or fresh_dir(spark, "activity")
    ST.count_activity(record_stream(spark, data_dir, topic), f"{base}/table", f"{base}/checkpoint")
    return ST.read_activity(spark, f"{base}/table")


def users_from_responses(responses: DataFrame, base: str, namespace: str) -> DataFrame:
    """Publish a stream of API responses as user messages, stream those into
    the user table, and return the table as SQL clients see it. Everything
    lives below ``base``; running again with the same one resumes."""
    spark = responses.sparkSession
    ST.publish_user_messages(responses, f"{base}/messages", f"{base}/checkpoint-messages")
    ST.ingest_users(ST.published_messages(spark, f"{base}/messages"), namespace, f"{base}/keyspace", f"{base}/checkpoint-users")
    return spark.sql(f"SELECT * FROM `{namespace}`.`users`")


def load_users_from_api(spark: SparkSession, data_dir: str, topic: str = "user_api_landing",
                        base: str | None = None, namespace: str | None = None) -> DataFrame:
    """The user table after all landed API responses have been published and stored."""
    return users_from_responses(record_stream(spark, data_dir, topic), base or fresh_dir(spark, "api-users"),
                                namespace or f"api_users_{uuid.uuid4().hex[:10]}")


MIRROR_TOPIC_TO_FILES_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", timestamp_type FROM topic_records
"""

COMPACT_STREAM_SQL = """
WITH r AS (SELECT topic, "partition", decode(key) AS key, decode(value) AS value, "offset", "timestamp"
           FROM topic_records WHERE topic = 'compacted_log' AND key IS NOT NULL),
l AS (SELECT *, row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS rk FROM r)
SELECT topic, "partition", key, value, "offset", "timestamp" FROM l WHERE rk = 1 AND value IS NOT NULL
"""

_USER_FIELDS = ["id", "first_name", "last_name", "gender", "address", "post_code", "email", "username",
                "registered_date", "phone", "picture"]

INGEST_USER_STREAM_SQL = f"""
WITH r AS (SELECT "partition", "offset", "timestamp", decode(value) AS text FROM topic_records
           WHERE topic = 'users_created'),
c0 AS (SELECT *, coalesce(CASE WHEN json_valid(text) THEN json_type(text) = 'OBJECT' END, false) AS obj FROM r),
c AS (SELECT *, CASE WHEN obj THEN text END AS jt FROM c0),
v AS (SELECT * FROM c WHERE obj AND {" AND ".join(f"json_exists(jt, '$.{f}')" for f in _USER_FIELDS)}
        AND json_extract_string(jt, '$.id') IS NOT NULL),
l AS (SELECT *, row_number() OVER (PARTITION BY json_extract_string(jt, '$.id')
                                   ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rk FROM v)
SELECT {", ".join(f"json_extract_string(jt, '$.{f}') AS {f}" for f in _USER_FIELDS)} FROM l WHERE rk = 1
"""

INDEX_CHANGE_EVENTS_SQL = """
WITH r AS (SELECT topic, "partition", "offset", decode(value) AS text FROM topic_records WHERE topic = 'page_changes'),
c AS (SELECT *, CASE WHEN json_valid(text) AND json_type(text, '$.payload') = 'VARCHAR'
                     THEN json_extract_string(text, '$.payload') END AS payload FROM r)
SELECT concat(topic, '+', "partition", '+', "offset") AS doc_id, payload AS body FROM c
WHERE coalesce(json_valid(payload) AND json_type(payload) = 'OBJECT', false)
"""

CHANGE_ACTIVITY_SQL = """
WITH r AS (SELECT decode(value) AS text FROM topic_records WHERE topic = 'page_changes'),
c AS (SELECT CASE WHEN json_valid(text) AND json_type(text, '$.payload') = 'VARCHAR'
                  THEN json_extract_string(text, '$.payload') END AS p FROM r),
e AS (SELECT json_extract_string(p, '$.wiki') AS wiki, TRY_CAST(json_extract(p, '$.timestamp') AS BIGINT) AS ts,
             TRY_CAST(json_extract(p, '$.bot') AS BOOLEAN) AS bot, TRY_CAST(json_extract(p, '$.length.new') AS BIGINT) AS new,
             TRY_CAST(json_extract(p, '$.length.old') AS BIGINT) AS old
      FROM c WHERE coalesce(json_valid(p) AND json_type(p) = 'OBJECT', false))
SELECT wiki, make_timestamp((ts - ts % 3600) * 1000000) AS hour_start, count(*) AS changes,
       CAST(count(*) FILTER (WHERE bot) AS BIGINT) AS bot_changes,
       CAST(coalesce(sum(new - coalesce(old, 0)), 0) AS BIGINT) AS bytes_added
FROM e GROUP BY ALL
"""
