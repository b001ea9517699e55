"""Structured Streaming pipelines over record streams.

Every pipeline keeps its progress in a checkpoint folder on shared storage,
so it can be stopped and resumed (or restarted after a lost driver) without
losing or repeating input. Rows are appended to a table as they are decoded,
refused ones with the reason beside the others, and readers resolve each key
to its latest row, like an upsert table. The resolution is a ``max_by``
aggregate, so no key needs state in the stream. See ``appended`` for how rows
are stored and how reads stay short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.functions.records import encode_json, json_keys, utf8_text
from kestrel.operators import extract as X
from kestrel.operators.records import keyed_records, latest_per_key
from kestrel.streaming.appended import append_stream, fold_rows, open_table, read_rows, row_folders, run_stream


def stop_stream(query: StreamingQuery) -> None:
    """Stop after the micro-batch in flight; progress is kept in the checkpoint."""
    query.stop()


def read_dead_letters(spark: SparkSession, table: str) -> DataFrame:
    """``partition, offset, value, error``: the records that a stream into ``table`` set aside."""
    return read_rows(spark, table).filter("error is not null").select("partition", "offset", "value", "error")


# -- mirroring -----------------------------------------------------------------


def mirror_records(stream: DataFrame, sink: str, checkpoint: str, trigger: str = "availableNow",
                   wait: bool = True) -> StreamingQuery:
    """Copy every record, all columns unchanged, into a Parquet folder sink.

    The file sink commits each micro-batch in its own log, so after stops,
    resumes and replays every record is in the sink exactly once.
    """
    writer = stream.writeStream.format("parquet").option("path", sink).outputMode("append")
    return run_stream(writer, checkpoint, trigger, wait=wait)


# -- compaction ------------------------------------------------------------------


def compact_stream(stream: DataFrame, table: str, checkpoint: str, topic: str = "compacted_log",
                   trigger: str = "availableNow", wait: bool = True) -> StreamingQuery:
    """Keep a compacted view of a keyed topic current as records arrive.

    ``read_compacted`` resolves each key to its highest offset and drops the
    keys whose latest record is a tombstone.
    """
    return append_stream(keyed_records(stream, topic), table, checkpoint, trigger, wait)


def read_compacted(spark: SparkSession, table: str, keep_tombstones: bool = False) -> DataFrame:
    """The live compacted view: latest row per key, deletes applied unless kept."""
    latest = latest_per_key(read_rows(spark, table))
    return latest if keep_tombstones else latest.filter(F.col("value").isNotNull())


def fold_compacted(spark: SparkSession, table: str) -> int:
    """Store the latest record per key, deletes kept, so that reads stay short."""
    return fold_rows(spark, table, latest_per_key)


# -- keyed upserts -------------------------------------------------------------------


def latest_by_key(rows: DataFrame, keys, order) -> DataFrame:
    """One row per key: the one with the greatest ``order`` (a map-side
    combined ``max_by``, so a hot key is reduced inside each task)."""
    keys, order = list(keys), list(order)
    rest = [c for c in rows.columns if c not in keys]
    latest = F.max_by(F.struct(*rest), F.struct(*order)).alias("_latest")
    return rows.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in rest])


def upsert_stream(stream: DataFrame, folder: str, checkpoint: str, trigger: str = "availableNow",
                  wait: bool = True) -> StreamingQuery:
    """Stream rows into a table in which a repeated key replaces the row it had.
    Read the table with ``read_upserted``."""
    return append_stream(stream, folder, checkpoint, trigger, wait)


def read_upserted(spark: SparkSession, folder: str, keys, order) -> DataFrame:
    """The upsert table: the row with the greatest ``order`` per key, so late
    or replayed input cannot bring an old row back."""
    return latest_by_key(read_rows(spark, folder), keys, order)


def fold_upserted(spark: SparkSession, folder: str, keys, order) -> int:
    """Store the latest row per key, so that reads stay short."""
    return fold_rows(spark, folder, lambda rows: latest_by_key(rows, keys, order))


# -- user ingestion ----------------------------------------------------------------

USER_ORDER = ("timestamp", "partition", "offset")


def classify_users(messages: DataFrame) -> DataFrame:
    """Each message once: the fields of those that can be stored, text and reason of the others."""
    rows = messages.select(*USER_ORDER, utf8_text("value").alias("value"))
    rows = rows.withColumn("_keys", json_keys("value"))
    rows = rows.select(*USER_ORDER, "value", X.user_message_problem(F.col("value"), F.col("_keys")).alias("error"),
                       F.from_json("value", X.user_message_schema()).alias("m"))
    stored = F.col("error").isNull()
    return rows.select(*USER_ORDER, F.when(~stored, F.col("value")).alias("value"), "error",
                       *[F.when(stored, F.col(f"m.{f}")).alias(f) for f in X.STORED_USER_FIELDS])


def latest_users(rows: DataFrame) -> DataFrame:
    """One row per id: the one with the greatest (timestamp, partition, offset)."""
    return latest_by_key(rows.select(*X.STORED_USER_FIELDS, *USER_ORDER), ["id"], USER_ORDER)


def user_table(spark: SparkSession, namespace: str) -> str:
    """Where the rows of the user table are: below the location that the catalog has for the namespace."""
    return f"{spark.catalog.getDatabase(namespace).locationUri.rstrip('/')}/users_log"


def _publish_users(spark: SparkSession, namespace: str) -> None:
    """Let SQL clients read the latest row per id as ``<namespace>.users``."""
    fields = ", ".join(X.STORED_USER_FIELDS)
    rows = " UNION ALL ".join(f"SELECT {fields}, {', '.join(USER_ORDER)} FROM parquet.`{folder}` WHERE error IS NULL"
                              for folder in row_folders(spark, user_table(spark, namespace)))
    spark.sql(f"CREATE OR REPLACE VIEW `{namespace}`.`users` AS SELECT latest.* FROM (SELECT max_by(struct({fields}), "
              f"struct({', '.join(USER_ORDER)})) AS latest FROM ({rows}) GROUP BY id)")


def ingest_users(stream: DataFrame, namespace: str, location: str, checkpoint: str,
                 trigger: str = "availableNow", wait: bool = True) -> StreamingQuery:
    """Stream user messages into the user table keyed by id.

    The namespace is created at ``location`` if absent. ``read_users``, and the
    view ``<namespace>.users`` for SQL clients, resolve ids to their latest
    message. Malformed messages are set aside; ``read_dead_letters`` of
    ``user_table`` returns them.
    """
    spark = stream.sparkSession
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` LOCATION '{location}'")
    rows, table = classify_users(stream), user_table(spark, namespace)
    open_table(spark, table, rows.schema, checkpoint)
    _publish_users(spark, namespace)
    return upsert_stream(rows, table, checkpoint, trigger, wait)


def read_users(spark: SparkSession, namespace: str) -> DataFrame:
    """The live user table: the latest row per id."""
    rows = read_rows(spark, user_table(spark, namespace)).filter("error is null")
    return latest_users(rows).select(*X.STORED_USER_FIELDS)


def fold_users(spark: SparkSession, namespace: str) -> int:
    """Store the latest row per id, dead letters kept, so that reads stay short."""
    def resolve(rows: DataFrame) -> DataFrame:
        return latest_users(rows.filter("error is null")).unionByName(rows.filter("error is not null"), allowMissingColumns=True)

    return fold_rows(spark, user_table(spark, namespace), resolve)


def publish_user_messages(responses: DataFrame, messages: str, checkpoint: str, trigger: str = "availableNow",
                          wait: bool = True) -> StreamingQuery:
    """Stream API responses into the table ``messages``: accepted ones as user
    messages in UTF-8 JSON, refused ones as they are with the reason."""
    checked = X.classify_responses(responses, keep=("partition", "offset"))
    message = encode_json("id", *X.USER_MESSAGE_FIELDS)
    rows = checked.select("partition", "offset", F.when(F.col("error").isNull(), message).otherwise(
        F.encode("text", "UTF-8")).alias("value"), "error")
    return append_stream(rows, messages, checkpoint, trigger, wait)


def published_messages(spark: SparkSession, messages: str) -> DataFrame:
    """The accepted messages of a table as a stream of records, ordered by when their file was written."""
    found = None
    for folder in row_folders(spark, messages):
        rows = (spark.readStream.schema("value binary, error string").parquet(folder).filter("error is null")
                .select("value", F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"),
                        F.col("_metadata.file_modification_time").alias("timestamp")))
        found = rows if found is None else found.unionByName(rows)
    return found


# -- activity counts ---------------------------------------------------------------

ACTIVITY_EVENT = "wiki string, timestamp bigint, bot boolean, length struct<new bigint, old bigint>"
HOUR = 3600
LAST_SECOND = 9_000_000_000_000


def _sum_activity(rows: DataFrame) -> DataFrame:
    return rows.groupBy("wiki", "hour_start").agg(
        F.sum("changes").alias("changes"), F.sum("bot_changes").alias("bot_changes"),
        F.sum("bytes_added").cast("decimal(38,0)").alias("bytes_added"))


def activity_of_events(records: DataFrame, enveloped: bool = True) -> DataFrame:
    """What each event adds to its wiki and UTC hour: a change, maybe one by a bot, and bytes."""
    event = F.col("event")
    new, old = (event["length"][name].cast("decimal(38,0)") for name in ("new", "old"))
    # Seconds beyond what a timestamp holds would stop the stream.
    second = F.when(F.abs(event["timestamp"]) < LAST_SECOND, event["timestamp"])
    return X.unwrap_envelope(records, ACTIVITY_EVENT, enveloped).select(
        event["wiki"].alias("wiki"),
        F.timestamp_seconds(second - F.pmod(second, F.lit(HOUR))).alias("hour_start"),
        F.lit(1).cast("bigint").alias("changes"), F.coalesce(event["bot"], F.lit(False)).cast("bigint").alias("bot_changes"),
        F.coalesce(new - F.coalesce(old, F.lit(0)), F.lit(0)).cast("decimal(38,0)").alias("bytes_added"))


def count_activity(stream: DataFrame, table: str, checkpoint: str, enveloped: bool = True,
                   trigger: str = "availableNow", wait: bool = True) -> StreamingQuery:
    """Keep hourly activity current from the change feed. Each event is
    appended with what it adds, so late ones count whenever they arrive and no
    state is held; ``read_activity`` adds them up."""
    return append_stream(activity_of_events(stream, enveloped), table, checkpoint, trigger, wait)


def read_activity(spark: SparkSession, table: str) -> DataFrame:
    """One row per wiki and hour. Sums of bytes beyond a 64-bit number are null."""
    return _sum_activity(read_rows(spark, table)).withColumn("bytes_added", F.col("bytes_added").try_cast("bigint"))


def fold_activity(spark: SparkSession, table: str) -> int:
    """Store the sums so far, so that reads stay short."""
    return fold_rows(spark, table, _sum_activity)


# -- change-event index ------------------------------------------------------------


def index_change_events(stream: DataFrame, index: str, checkpoint: str, enveloped: bool = True,
                        trigger: str = "availableNow", wait: bool = True) -> StreamingQuery:
    """Stream the change feed into index documents (id from topic, partition
    and offset; body the event JSON as carried); ``read_dead_letters`` returns
    the undecodable records."""
    checked = X.classify_events(stream, enveloped, keep=("topic", "partition", "offset"))
    good = F.col("error").isNull()
    doc_id = F.concat_ws("+", "topic", F.col("partition").cast("string"), F.col("offset").cast("string"))
    rows = checked.select("partition", "offset", F.when(good, doc_id).alias("doc_id"), F.when(good, F.col("event")).alias("body"),
                          F.when(~good, F.col("text")).alias("value"), "error")
    return append_stream(rows, index, checkpoint, trigger, wait)


def _documents_by_id(rows: DataFrame) -> DataFrame:
    return rows.filter("error is null").groupBy("doc_id").agg(F.max("body").alias("body"))


def read_index(spark: SparkSession, index: str) -> DataFrame:
    """Documents by id (a document that arrives twice is held once)."""
    return _documents_by_id(read_rows(spark, index))


__all__ = [
    "run_stream", "stop_stream", "mirror_records", "compact_stream", "read_compacted", "fold_compacted", "ingest_users",
    "read_users", "fold_users", "latest_users", "user_table", "index_change_events", "read_index", "latest_by_key",
    "upsert_stream", "read_upserted", "fold_upserted", "read_dead_letters", "publish_user_messages", "published_messages",
    "activity_of_events", "count_activity", "read_activity", "fold_activity",
]
