"""Scans of text, CSV and delimited files, line parsing and record sources.

Readers declare schemas instead of inferring them where the layout is known,
so no extra pass over the data is spent on inference and a bad field becomes
null rather than failing a task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Columns of a record frame, the shape a broker source delivers.
RECORD_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                 "timestamp timestamp, timestamp_type int")


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (``value``), kept exactly: empty lines, leading tabs
    and trailing spaces stay."""
    return spark.read.option("lineSep", "\n").text(path)


def scan_csv(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",",
             encoding: str = "UTF-8") -> DataFrame:
    """Headerless CSV with declared column types; fields beyond the schema
    are ignored and a field that does not fit its type becomes null."""
    return (spark.read.schema(schema).option("header", "false").option("sep", sep)
            .option("encoding", encoding).option("mode", "PERMISSIVE")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .csv(path))


def scan_csv_header(spark: SparkSession, path: str, schema: StructType | str | None = None,
                    infer: bool = False, keep_empty: bool = False) -> DataFrame:
    """CSV whose first line names the columns. Quoted fields may hold commas,
    doubled quotes and line breaks. Give a schema where it is known; inference
    costs one more pass over the file. With ``keep_empty`` a quoted empty
    field stays empty text, and only an unquoted one is null."""
    reader = (spark.read.option("header", "true").option("multiLine", "true").option("escape", '"')
              .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false"))
    if keep_empty:
        reader = reader.option("emptyValue", "").option("nullValue", None)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    else:
        reader = reader.option("inferSchema", str(bool(infer)).lower())
    return reader.csv(path)


def scan_delimited(spark: SparkSession, path: str, schema: StructType | str, sep: str,
                   encoding: str = "UTF-8") -> DataFrame:
    """Tab, space or pipe separated text in a stated encoding (for example
    ISO-8859-1) with a declared schema; fields beyond it are ignored."""
    return (spark.read.schema(schema).option("sep", sep).option("encoding", encoding)
            .option("header", "false").option("quote", "\u0000").option("mode", "PERMISSIVE")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .csv(path))


def split_fields(col: str, sep: str, fields: Mapping[str, str] | Sequence[tuple[str, str]]) -> list[Column]:
    """Columns picked by position from a split at ``sep`` (a regular
    expression), cast to the given types; a field that does not fit its type,
    or is missing, becomes null instead of failing."""
    pairs = fields.items() if isinstance(fields, Mapping) else fields
    parts = F.split(F.col(col), sep, -1)
    out = []
    for i, (name, typ) in enumerate(pairs):
        raw = F.get(parts, i)
        out.append((raw if typ == "string" else raw.try_cast(typ)).alias(name))
    return out


def parse_lines(df: DataFrame, sep: str, fields: Mapping[str, str] | Sequence[tuple[str, str]],
                col: str = "value") -> DataFrame:
    """Split each line at ``sep`` and pick typed fields by position."""
    return df.select(*split_fields(col, sep, fields))


def read_records(spark: SparkSession, source: str | None = None, *, fmt: str = "parquet",
                 options: Mapping[str, str] | None = None, streaming: bool = False,
                 starting: str = "earliest", max_files_per_trigger: int | None = None,
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A record frame from a broker topic or from landed record files.

    ``fmt='kafka'`` subscribes through the broker source (``options`` carry
    ``kafka.bootstrap.servers`` and ``subscribe``; ``starting`` becomes
    ``startingOffsets``; ``max_offsets_per_trigger`` bounds a micro-batch).
    Otherwise ``source`` is a folder or glob of record files with the
    record-frame columns (``max_files_per_trigger`` bounds a micro-batch); a
    single file is read as a one-file glob, which the streaming file source
    accepts.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        opts = kafka_source_options(opts, starting, streaming, max_offsets_per_trigger)
        reader = spark.readStream if streaming else spark.read
        return reader.format("kafka").options(**opts).load()
    path = one_file_glob(source) if source.endswith(".parquet") else source
    if streaming:
        reader = spark.readStream.schema(RECORD_SCHEMA).options(**opts)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.format(fmt).load(path)
    return spark.read.schema(RECORD_SCHEMA).options(**opts).format(fmt).load(path)


def kafka_source_options(options: Mapping[str, str], starting: str = "earliest", streaming: bool = True,
                         max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """Options of the broker source: the caller's (``kafka.bootstrap.servers``,
    ``subscribe`` and any ``kafka.*`` consumer settings) plus where to start
    and how many offsets one micro-batch may take. A subscription is
    required; the caller's own settings win."""
    opts = {k: str(v) for k, v in options.items()}
    if not any(k in opts for k in ("subscribe", "subscribePattern", "assign")):
        raise ValueError("the broker source needs 'subscribe', 'subscribePattern' or 'assign'")
    opts.setdefault("startingOffsets", starting)
    if not streaming and opts["startingOffsets"] == "latest":
        raise ValueError("a batch read can't start at the latest offsets; they are where it ends")
    if streaming and max_offsets_per_trigger:
        opts.setdefault("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if not streaming:
        opts.setdefault("endingOffsets", "latest")
    return opts


def one_file_glob(path: str) -> str:
    """``.../name.parquet`` as the glob ``.../name.parque[t]``: matches the
    same file or folder, and lets the streaming file source list it."""
    return f"{path[:-1]}[{path[-1]}]"
