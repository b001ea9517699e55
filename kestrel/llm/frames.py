"""Small DataFrame helpers that the operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kestrel.session import fresh_dir


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared checkpoint folder and
    read it back: later steps neither compute it again nor depend on the
    executors that made it."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
