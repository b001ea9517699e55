"""Tables that streams append to, and that are resolved when read.

Rows go through Spark's own file sink, whose log holds each micro-batch once,
however often it is replayed. A query that starts anew with another checkpoint
numbers its micro-batches from 0 again, so each checkpoint has a folder of its
own in the table; a small list beside them names the folders.

What a table means, such as the latest row per key, is worked out by its
readers. ``fold_rows`` stores that result once in a while, so reads don't grow
with the history: files it covers are not read again.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

_FILE = "_metadata.file_path"


def run_stream(writer, checkpoint: str, trigger: str = "availableNow", query_name: str | None = None,
               wait: bool = True) -> StreamingQuery:
    """Start a configured ``DataStreamWriter`` with its own checkpoint.

    ``trigger='availableNow'`` processes everything present and stops (a
    resumable batch run); any other value is a processing interval such as
    ``'10 seconds'`` for a query that keeps running. Independent readers of
    one source use separate checkpoints and each see every record.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if trigger == "availableNow":
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    query = writer.start()
    if wait:
        query.awaitTermination()
    return query


def _listed(spark: SparkSession, path: str) -> list[Row]:
    """The rows of a short list, none if nothing was ever written to it."""
    try:
        return spark.read.parquet(path).collect()
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def _add(spark: SparkSession, path: str, schema: str, *values) -> None:
    spark.createDataFrame([values], schema).coalesce(1).write.mode("append").parquet(path)


def row_folders(spark: SparkSession, table: str) -> list[str]:
    """The folders that streams have written rows to, one per checkpoint."""
    return sorted({f"{table}/{row['folder']}" for row in _listed(spark, f"{table}/folders")})


def open_table(spark: SparkSession, table: str, schema: StructType, checkpoint: str) -> str:
    """The folder in ``table`` for the rows of one checkpoint, readable (and empty) from the start."""
    folder = f"rows-{hashlib.md5(checkpoint.rstrip('/').encode()).hexdigest()[:12]}"
    if f"{table}/{folder}" not in row_folders(spark, table):
        spark.createDataFrame([], schema).write.mode("append").parquet(f"{table}/{folder}")
        _add(spark, f"{table}/folders", "folder string, schema string", folder, schema.json())
    return f"{table}/{folder}"


def append_stream(rows: DataFrame, table: str, checkpoint: str, trigger: str = "availableNow",
                  wait: bool = True) -> StreamingQuery:
    """Append a stream of rows to a table, each exactly once."""
    folder = open_table(rows.sparkSession, table, rows.schema, checkpoint)
    return run_stream(rows.writeStream.format("parquet").option("path", folder).outputMode("append"), checkpoint,
                      trigger, wait=wait)


def _last_fold(spark: SparkSession, table: str) -> Row | None:
    return max(_listed(spark, f"{table}/folds"), key=lambda row: row["number"], default=None)


def _parts(spark: SparkSession, table: str) -> list[DataFrame]:
    """The rows of each folder. A DataFrame keeps the list of files it was made with."""
    schemas = {row["folder"]: StructType.fromJson(json.loads(row["schema"])) for row in _listed(spark, f"{table}/folders")}
    return [spark.read.schema(schema).parquet(f"{table}/{folder}") for folder, schema in sorted(schemas.items())]


def _rows(spark: SparkSession, table: str, parts: list[DataFrame]) -> DataFrame:
    """The last fold and the rows of all files that it doesn't cover."""
    fold = _last_fold(spark, table)
    if fold is not None:
        # As many names as Spark itself lists to read the table.
        covered = [row[0] for row in spark.read.parquet(f"{table}/{fold['folder']}-files").collect()]
        parts = [part.filter(~F.col(_FILE).isin(covered)) for part in parts]
        parts.insert(0, spark.read.schema(parts[0].schema).parquet(f"{table}/{fold['folder']}"))
    return reduce(DataFrame.unionByName, parts)


def read_rows(spark: SparkSession, table: str) -> DataFrame:
    """All rows of a table, those that were folded in their folded form."""
    return _rows(spark, table, _parts(spark, table))


def fold_rows(spark: SparkSession, table: str, resolve: Callable[[DataFrame], DataFrame]) -> int:
    """Store what ``resolve`` makes of all rows so far, and return the number of this fold.

    ``resolve`` must give the same for its own result and further rows as for
    all rows together. Streams may go on writing meanwhile; run one fold at a
    time. The files it covers stay where they are.
    """
    parts = _parts(spark, table)
    last = _last_fold(spark, table)
    number, folder = (last["number"] if last else 0) + 1, f"folded-{uuid.uuid4().hex[:12]}"
    resolve(_rows(spark, table, parts)).write.parquet(f"{table}/{folder}")
    files = reduce(DataFrame.unionByName, [part.select(F.col(_FILE).alias("file")).distinct() for part in parts])
    files.write.parquet(f"{table}/{folder}-files")
    _add(spark, f"{table}/folds", "number int, folder string", number, folder)
    return number
