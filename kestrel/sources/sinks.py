"""Sinks: CSV export, record folders or topics, document exports and catalog
tables.

Batch sinks write with Spark's committers (a failed task's output is
discarded), so a rerun after a lost executor leaves no partial files.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.records import is_json_object, utf8_text
from kestrel.sources.readers import RECORD_SCHEMA


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """CSV with a header line and no index column. Fields holding the
    separator, quotes or line breaks are quoted with doubled inner quotes;
    leading and trailing spaces are kept; null is an empty unquoted field and
    the empty string is a quoted empty field, so both read back as written."""
    (df.write.mode(mode).option("header", "true").option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("emptyValue", '""').option("nullValue", "")
     .csv(path))


def read_csv_back(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a folder written by ``write_csv`` with the same column types.

    An empty unquoted field is null already; with no null marker set, a
    quoted empty field stays the empty string instead of also becoming null.
    """
    return (spark.read.schema(schema).option("header", "true").option("multiLine", "true")
            .option("quote", '"').option("escape", '"')
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("emptyValue", "").option("nullValue", None)
            .csv(path))


def write_records(records: DataFrame, target: str, *, fmt: str = "parquet",
                  options: Mapping[str, str] | None = None, mode: str = "append") -> None:
    """Publish ``key`` (optional) and ``value`` records.

    ``fmt='kafka'`` produces to a topic (``options`` carry
    ``kafka.bootstrap.servers``, ``topic`` and producer settings such as
    ``kafka.acks`` and ``kafka.batch.size``, which pass through). Otherwise
    the records land in a folder with the record-frame columns ``key`` and
    ``value``.
    """
    cols = [c for c in ("key", "value", "topic", "partition") if c in records.columns]
    if fmt == "kafka":
        records.select(*cols).write.format("kafka").options(**kafka_sink_options(options or {}, cols)).save()
        return
    if "key" not in records.columns:
        records = records.withColumn("key", F.lit(None).cast("binary"))
    records.select("key", "value").write.mode(mode).format(fmt).options(**dict(options or {})).save(target)


def kafka_sink_options(options: Mapping[str, str], columns: Sequence[str]) -> dict[str, str]:
    """Options of the broker sink: the caller's (``kafka.bootstrap.servers``,
    producer settings such as ``kafka.acks`` and ``kafka.batch.size``, which
    pass through) and a ``topic`` unless the records carry their own."""
    opts = {k: str(v) for k, v in options.items()}
    if "topic" not in opts and "topic" not in columns:
        raise ValueError("give a 'topic' option or a topic column")
    if "kafka.bootstrap.servers" not in opts:
        raise ValueError("the broker sink needs 'kafka.bootstrap.servers'")
    return opts


def read_record_folder(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The records a folder sink holds."""
    return spark.read.format(fmt).load(path)


def document_rows(records: DataFrame) -> DataFrame:
    """``doc_id, body``: one schemaless document per record whose value is a
    JSON object; the id is topic + partition + offset, keys are ignored and
    malformed bodies are skipped."""
    body = utf8_text(F.col("value"))
    return (records.select(F.concat_ws("+", "topic", F.col("partition").cast("string"),
                                       F.col("offset").cast("string")).alias("doc_id"),
                           body.alias("body"))
            .filter(is_json_object(F.col("body"))))


def export_documents(records: DataFrame, target: str, mode: str = "append") -> None:
    """Write documents as JSON lines ``{"doc_id": ..., "body": ...}``."""
    document_rows(records).write.mode(mode).json(target)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """The documents an export folder holds."""
    return spark.read.schema("doc_id string, body string").json(path)


def ensure_tables(spark: SparkSession, namespace: str, tables: Mapping[str, str], location: str,
                  reset: bool = False) -> None:
    """Create a namespace at ``location`` and its tables (``{name: column
    DDL}``) as Parquet tables if absent.

    Tables are external (each has its own folder), so dropping one never
    deletes data. With ``reset`` the existing tables are dropped from the
    catalog and created again, empty, in new folders; the old files stay
    where they are.
    """
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` LOCATION '{location}'")
    for name, ddl in tables.items():
        folder = f"{location}/{name}"
        if reset:
            spark.sql(f"DROP TABLE IF EXISTS `{namespace}`.`{name}`")
            folder = f"{location}/{name}-{uuid.uuid4().hex[:12]}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{namespace}`.`{name}` ({ddl}) USING parquet LOCATION '{folder}'")


def load_table(df: DataFrame, table: str, columns: Sequence[str] | None = None) -> None:
    """Append rows to a catalog table, matching columns by name (never by
    position): the frame is reordered to the table's column order first."""
    spark = df.sparkSession
    cols = list(columns) if columns else spark.table(table).columns
    df.select(*cols).write.insertInto(table, overwrite=False)


def jdbc_sink_options(url: str, table: str, properties: Mapping[str, str] | None = None,
                      batch_size: int = 10_000) -> dict[str, str]:
    """Options of a relational sink; ``properties`` (user, driver, ...) win over the defaults."""
    if not url.startswith("jdbc:"):
        raise ValueError(f"not a JDBC address: {url.split(':')[0]}:...")
    return {"batchsize": str(batch_size), **(properties or {}), "url": url, "dbtable": table}


def load_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
              batch_size: int = 10_000) -> None:
    """Append rows to a relational table over JDBC, in batches."""
    df.write.format("jdbc").options(**jdbc_sink_options(url, table, properties, batch_size)).mode("append").save()


__all__ = [
    "RECORD_SCHEMA", "kafka_sink_options", "write_csv", "read_csv_back", "write_records", "read_record_folder",
    "document_rows", "export_documents", "read_documents", "ensure_tables", "load_table",
    "jdbc_sink_options", "load_jdbc",
]
