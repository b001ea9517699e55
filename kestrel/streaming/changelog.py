"""The change log of a keyed topic: what each record does to the topic's live view.

A stateful operator remembers the last record of every key in the state store,
so a record is told apart as insert, update or delete when it arrives. State,
progress and the sink's own log are committed together per micro-batch; stops,
resumes and replays neither lose nor repeat a change.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from kestrel.functions.records import utf8_text
from kestrel.streaming.appended import run_stream

# Tasks get these functions by value, so executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHANGES = ("topic string, partition int, offset bigint, micros bigint, key string, change string, "
            "old_value string, new_value string")


def changes_of_key(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes of one key by the records of one micro-batch, in offset order.

    The state holds the offset and value of the key's last record. Records at
    or before that offset came twice and change nothing.
    """
    last, value = state.get if state.exists else (-1, None)
    rows = sorted({offset: (micros, new) for chunk in chunks for offset, micros, new in zip(
        chunk["offset"].tolist(), chunk["micros"].tolist(), chunk["value"].tolist())}.items())
    found = []
    for offset, (micros, new) in rows:
        if offset <= last:
            continue
        if new is not None or value is not None:
            change = "delete" if new is None else "insert" if value is None else "update"
            found.append((key[0], key[1], offset, micros, key[2], change, value, new))
        last, value = offset, new
    state.update((last, value))
    yield pd.DataFrame(found, columns=["topic", "partition", "offset", "micros", "key", "change", "old_value", "new_value"])


def log_changes(stream: DataFrame, sink: str, checkpoint: str, topic: str = "compacted_log",
                trigger: str = "availableNow", wait: bool = True) -> StreamingQuery:
    """Write every insert, update and delete of a keyed topic to a folder as its records arrive.

    The stream has to keep the offset order of each partition from one
    micro-batch to the next. One key's records of a micro-batch meet in one
    task, so bound the size of micro-batches where a key may be hot. Records
    without a key are ignored. Read the folder with ``read_changes``.
    """
    records = stream.filter((F.col("topic") == topic) & F.col("key").isNotNull()).select(
        "topic", "partition", utf8_text("key").alias("key"), "offset", F.unix_micros("timestamp").alias("micros"),
        utf8_text("value").alias("value"))
    changes = records.groupBy("topic", "partition", "key").applyInPandasWithState(
        changes_of_key, _CHANGES, "last bigint, value string", "append", GroupStateTimeout.NoTimeout)
    return run_stream(changes.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint,
                      trigger, wait=wait)


def read_changes(spark: SparkSession, sink: str) -> DataFrame:
    """The changes logged so far."""
    return spark.read.schema(_CHANGES).parquet(sink).select(
        "topic", "partition", "offset", F.timestamp_micros("micros").alias("timestamp"), "key", "change", "old_value",
        "new_value")


def apply_changes(changes: DataFrame) -> DataFrame:
    """``topic, partition, key, value, offset, timestamp``: the live view that the changes lead to."""
    last = changes.groupBy("topic", "partition", "key").agg(
        F.max_by(F.struct(F.col("new_value").alias("value"), "offset", "timestamp"), "offset").alias("last"))
    return last.filter("last.value is not null").select("topic", "partition", "key", "last.*")
