"""Reading the named input tables of a data set folder.

A data set folder holds one Parquet file (or folder) per table, named
``<table>.parquet``. Reads are lazy, so the projections and filters of the
jobs reach the Parquet scan (column pruning and predicate pushdown).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` of a data set folder lives."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of the data set folder ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
