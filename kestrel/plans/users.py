"""Jobs that turn landed user API responses into flat user messages, publish
them, and decode and validate the messages of the users topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.records import decode_json, encode_json, is_json_object, json_keys, utf8_text
from kestrel.functions.util import computed_once
from kestrel.operators import extract as X
from kestrel.operators import relational as R
from kestrel.session import fresh_dir
from kestrel.sources import sinks
from kestrel.tables import read_table

API_TOPIC = "user_api_landing"
USERS_TOPIC = "users_created"


def _topic(spark, data_dir, topic) -> DataFrame:
    return read_table(spark, data_dir, "topic_records").filter(F.col("topic") == topic)


def flatten_user_profiles_of(responses: DataFrame) -> DataFrame:
    """``offset`` and the flat profile fields of every response with a
    non-empty ``results`` array."""
    return X.classify_responses(responses).filter("error is null or error <> 'malformed'").drop("text", "error", "id")


def flatten_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat profile fields of every usable API response."""
    flat = flatten_user_profiles_of(_topic(spark, data_dir, API_TOPIC))
    return flat.select("offset", "gender", "first_name", "last_name", "address", "post_code", "email",
                       "username", "dob", "registered_date", "phone", "picture")


def api_dead_letters_of(responses: DataFrame) -> DataFrame:
    """Responses that cannot become user messages, with the reason."""
    return X.classify_responses(responses).filter("error is not null").select(
        "offset", F.col("text").alias("value"), "error")


def user_records_from_api(spark: SparkSession, data_dir: str, target: str | None = None,
                          dead_letters: str | None = None) -> DataFrame:
    """Publish each accepted response as an unkeyed UTF-8 JSON user message
    (nulls kept) and set rejected responses aside with their reason.

    Responses are parsed and classified once and staged in the shared
    folder; the messages, the dead letters and the returned rows all read
    the staged table.
    """
    base = fresh_dir(spark, "user-messages")
    target = target or f"{base}/messages"
    dead_letters = dead_letters or f"{base}/dead-letters"
    X.classify_responses(_topic(spark, data_dir, API_TOPIC)).write.parquet(f"{base}/classified")
    classified = spark.read.parquet(f"{base}/classified")
    fields = ["id", *X.USER_MESSAGE_FIELDS]
    accepted = classified.filter(F.col("error").isNull())
    sinks.write_records(accepted.select(encode_json(*fields).alias("value")), target)
    (classified.filter(F.col("error").isNotNull())
     .select("offset", F.col("text").alias("value"), "error").write.mode("append").parquet(dead_letters))
    return accepted.select(F.col("offset").alias("source_offset"), *fields)


def api_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """API responses that cannot become user messages, with the reason."""
    return api_dead_letters_of(_topic(spark, data_dir, API_TOPIC))


def user_dead_letters_of(messages: DataFrame) -> DataFrame:
    """User messages that cannot be stored, with the reason."""
    rows = messages.select("partition", "offset", utf8_text("value").alias("value"))
    rows = rows.withColumn("_keys", json_keys("value"))
    error = X.user_message_problem(F.col("value"), F.col("_keys"))
    return (rows.select("partition", "offset", "value", computed_once(error).alias("error"))
            .filter(F.col("error").isNotNull()))


def user_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """User messages that cannot be stored, with the reason."""
    return user_dead_letters_of(_topic(spark, data_dir, USERS_TOPIC))


def decode_user_messages_of(messages: DataFrame) -> DataFrame:
    """Message bytes decoded with the stored-user schema, all text; a value
    that is not a JSON object gives a row of nulls."""
    text = utf8_text("value")
    decoded = decode_json(F.when(is_json_object(text), text), X.user_message_schema())
    return R.flatten_struct(messages.select("partition", "offset", decoded.alias("m")),
                            {field: f"m.{field}" for field in X.STORED_USER_FIELDS}, keep=("partition", "offset"))


def decode_user_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """User messages decoded with the stored-user schema, repeats kept."""
    return decode_user_messages_of(_topic(spark, data_dir, USERS_TOPIC))


_API = """
WITH r AS (SELECT "offset", decode(value) AS text FROM topic_records WHERE topic = 'user_api_landing'),
ok AS (SELECT *, CASE WHEN json_valid(text) AND json_type(text) = 'OBJECT' AND json_type(text, '$.results') = 'ARRAY'
                 THEN json_array_length(text, '$.results') > 0 END AS usable
       FROM r)
"""

FLATTEN_USER_PROFILES_SQL = _API + """
SELECT "offset",
  json_extract_string(text, '$.results[0].gender') AS gender,
  json_extract_string(text, '$.results[0].name.first') AS first_name,
  json_extract_string(text, '$.results[0].name.last') AS last_name,
  json_extract_string(text, '$.results[0].location.street.number') || ' ' ||
  json_extract_string(text, '$.results[0].location.street.name') || ', ' ||
  json_extract_string(text, '$.results[0].location.city') || ', ' ||
  json_extract_string(text, '$.results[0].location.state') || ', ' ||
  json_extract_string(text, '$.results[0].location.country') AS address,
  json_extract_string(text, '$.results[0].location.postcode') AS post_code,
  json_extract_string(text, '$.results[0].email') AS email,
  json_extract_string(text, '$.results[0].login.username') AS username,
  json_extract_string(text, '$.results[0].dob.date') AS dob,
  json_extract_string(text, '$.results[0].registered.date') AS registered_date,
  json_extract_string(text, '$.results[0].phone') AS phone,
  json_extract_string(text, '$.results[0].picture.medium') AS picture
FROM ok WHERE usable
"""

_PATHS = ["name.first", "name.last", "gender", "location.street.number", "location.street.name",
          "location.city", "location.state", "location.country", "location.postcode", "email",
          "login.username", "dob.date", "registered.date", "phone", "picture.medium"]
_COMPLETE = " AND ".join(f"json_extract(text, '$.results[0].{p}') IS NOT NULL" for p in _PATHS)

API_DEAD_LETTERS_SQL = _API + f"""
SELECT "offset", text AS value,
       CASE WHEN NOT coalesce(usable, false) THEN 'malformed' ELSE 'missing_field' END AS error
FROM ok WHERE NOT coalesce(usable, false) OR NOT ({_COMPLETE})
"""

_FIELDS = ["id", "first_name", "last_name", "gender", "address", "post_code", "email", "username",
           "registered_date", "phone", "picture"]

USER_DEAD_LETTERS_SQL = f"""
WITH r AS (SELECT "partition", "offset", decode(value) AS text FROM topic_records WHERE topic = 'users_created'),
c0 AS (SELECT *, coalesce(CASE WHEN json_valid(text) THEN json_type(text) = 'OBJECT' END, false) AS obj FROM r),
c AS (SELECT *, CASE WHEN obj THEN text END AS jt FROM c0),
e AS (SELECT "partition", "offset", text AS value,
        CASE WHEN NOT obj THEN 'malformed'
             WHEN NOT ({" AND ".join(f"json_exists(jt, '$.{f}')" for f in _FIELDS)}) THEN 'missing_field'
             WHEN json_extract_string(jt, '$.id') IS NULL THEN 'null_id' END AS error
      FROM c)
SELECT * FROM e WHERE error IS NOT NULL
"""

DECODE_USER_MESSAGES_SQL = f"""
WITH r AS (SELECT "partition", "offset", decode(value) AS text FROM topic_records WHERE topic = 'users_created'),
c0 AS (SELECT *, coalesce(CASE WHEN json_valid(text) THEN json_type(text) = 'OBJECT' END, false) AS obj FROM r),
c AS (SELECT *, CASE WHEN obj THEN text END AS jt FROM c0)
SELECT "partition", "offset",
  {", ".join(f"json_extract_string(jt, '$.{f}') AS {f}" for f in _FIELDS)}
FROM c
"""
