"""Jobs over the change feed: decoding connector envelopes into typed
change events and setting undecodable records aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import extract as X
from kestrel.tables import read_table

CHANGES_TOPIC = "page_changes"

EVENT_COLUMNS = ["offset", "event_id", "type", "namespace", "title", "user", "bot", "minor", "patrolled",
                 "length_new", "revision_new", "wiki", "server_name", "event_ts", "comment"]


def _changes(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "topic_records").filter(F.col("topic") == CHANGES_TOPIC)


def unwrap_change_envelopes(spark: SparkSession, data_dir: str, enveloped: bool = True) -> DataFrame:
    """Typed change events of every record whose envelope and payload decode."""
    return X.decode_change_events(_changes(spark, data_dir), enveloped).select(*EVENT_COLUMNS)


def change_dead_letters_of(records: DataFrame, enveloped: bool = True) -> DataFrame:
    """Change records that cannot be decoded, with the reason."""
    return X.classify_events(records, enveloped).filter("error is not null").select(
        "partition", "offset", F.col("text").alias("value"), "error")


def change_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change-feed records that cannot be decoded, with the reason."""
    return change_dead_letters_of(_changes(spark, data_dir)).select("offset", "value", "error")


_ENVELOPES = """
WITH r AS (SELECT "offset", decode(value) AS text FROM topic_records WHERE topic = 'page_changes'),
c AS (SELECT *, coalesce(json_valid(text), false) AS is_json,
        CASE WHEN json_valid(text) AND json_type(text, '$.payload') = 'VARCHAR'
             THEN json_extract_string(text, '$.payload') END AS payload FROM r),
d AS (SELECT *, coalesce(json_valid(payload) AND json_type(payload) = 'OBJECT', false) AS ok FROM c)
"""

UNWRAP_CHANGE_ENVELOPES_SQL = _ENVELOPES + """
SELECT "offset",
  TRY_CAST(json_extract(payload, '$.id') AS BIGINT) AS event_id,
  json_extract_string(payload, '$.type') AS type,
  TRY_CAST(json_extract(payload, '$.namespace') AS INTEGER) AS namespace,
  json_extract_string(payload, '$.title') AS title,
  json_extract_string(payload, '$.user') AS "user",
  TRY_CAST(json_extract(payload, '$.bot') AS BOOLEAN) AS bot,
  TRY_CAST(json_extract(payload, '$.minor') AS BOOLEAN) AS minor,
  TRY_CAST(json_extract(payload, '$.patrolled') AS BOOLEAN) AS patrolled,
  TRY_CAST(json_extract(payload, '$.length.new') AS BIGINT) AS length_new,
  TRY_CAST(json_extract(payload, '$.revision.new') AS BIGINT) AS revision_new,
  json_extract_string(payload, '$.wiki') AS wiki,
  json_extract_string(payload, '$.server_name') AS server_name,
  TRY_CAST(json_extract(payload, '$.timestamp') AS BIGINT) AS event_ts,
  json_extract_string(payload, '$.comment') AS comment
FROM d WHERE ok
"""

CHANGE_DEAD_LETTERS_SQL = _ENVELOPES + """
SELECT "offset", text AS value,
  CASE WHEN NOT is_json THEN 'not_json' WHEN payload IS NULL THEN 'no_envelope' ELSE 'bad_payload' END AS error
FROM d WHERE NOT ok
"""
