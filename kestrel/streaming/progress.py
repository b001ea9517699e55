"""How far each reader of a record stream has come.

A reader notes after every micro-batch up to which offset it has read each
topic partition. The notes of all readers lie in one folder, a few rows per
micro-batch, and can be read while the readers run. A micro-batch that is
replayed writes the same note again, which counts once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.streaming.appended import run_stream

_NOTES = "reader string, batch_id bigint, topic string, partition int, next_offset bigint, n bigint"


def read_and_note(stream: DataFrame, reader: str, notes: str, checkpoint: str,
                  work: Callable[[DataFrame], None] | None = None, trigger: str = "availableNow",
                  wait: bool = True) -> StreamingQuery:
    """Run ``work`` on every micro-batch and then note the reader's progress in the folder ``notes``.

    Each reader needs a checkpoint of its own, from which it resumes.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        if work is not None:
            work(batch)
        batch.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"), F.count("*").alias("n")).select(
            F.lit(reader).alias("reader"), F.lit(batch_id).cast("bigint").alias("batch_id"), "topic", "partition",
            "next_offset", "n").coalesce(1).write.mode("append").parquet(notes)

    return run_stream(stream.writeStream.foreachBatch(handle), checkpoint, trigger, query_name=reader, wait=wait)


def reader_progress(spark: SparkSession, notes: str, records: DataFrame) -> DataFrame:
    """``reader, topic, partition, next_offset, end_offset, lag, unread``: what each
    reader has read of ``records`` and how much it still has to read.

    ``lag`` is a difference of offsets, ``unread`` a number of records; they
    differ where offsets have gaps. A partition that a reader has not begun
    starts at its first offset.
    """
    noted = spark.read.schema(_NOTES).parquet(notes).distinct()
    read = noted.groupBy("reader", "topic", "partition").agg(
        F.max("next_offset").alias("next_offset"), F.sum("n").alias("n"))
    # A few rows each: one per topic partition, one per reader.
    ends = records.groupBy("topic", "partition").agg(
        F.min("offset").alias("first"), (F.max("offset") + 1).alias("end_offset"), F.count("*").alias("every"))
    every = ends.crossJoin(F.broadcast(noted.select("reader").distinct()))
    start = F.coalesce("next_offset", "first")
    return every.join(read, ["reader", "topic", "partition"], "left").select(
        "reader", "topic", "partition", start.alias("next_offset"), "end_offset", (F.col("end_offset") - start).alias("lag"),
        (F.col("every") - F.coalesce("n", F.lit(0))).alias("unread"))
