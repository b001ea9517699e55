"""Positions and running totals over a whole table, without sorting it in one task.

Rows are dealt to tasks by ranges of the sort order, so every task sorts and
adds up a share of its own. The totals of all earlier ranges, one number per
range, are added afterwards. No key's rows have to meet in one task, unlike in
a window over the whole table.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import shared_dir


def running_totals(df: DataFrame, order: Sequence[Column | str], totals: Mapping[str, Column]) -> DataFrame:
    """``df`` with a column for each of ``totals``: the sum of the given whole
    numbers over this row and all rows before it in ``order``.

    ``order`` should be unique, since rows that tie come in any order. Nulls
    count as 0. ``{"position": F.lit(1)}`` numbers the rows from 1 without
    gaps. The sorted shares are checkpointed, so a lost executor can't change
    the ranges between the steps.
    """
    shared_dir(df.sparkSession)
    names = list(totals)
    amounts = df.select("*", *[F.coalesce(totals[name].cast("bigint"), F.lit(0)).alias(name) for name in names])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = dict.fromkeys(names, 0)
        for batch in batches:
            for name in names if batch.num_rows else ():
                sums = pc.cumulative_sum(batch[name], start=before[name])
                before[name] = sums[-1].as_py()
                batch = batch.set_column(batch.schema.get_field_index(name), name, sums)
            yield batch

    shares = (amounts.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(add_up, amounts.schema)
              .select("*", F.spark_partition_id().alias("_share"), F.monotonically_increasing_id().alias("_place"))
              .checkpoint(eager=True))
    # One row per share; the window sees no others.
    last = shares.groupBy("_share").agg(*[F.max_by(name, "_place").alias(name) for name in names])
    earlier = Window.orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    offsets = last.select("_share", *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"_{name}") for name in names])
    return shares.join(F.broadcast(offsets), "_share").select(
        *df.columns, *[(F.col(name) + F.col(f"_{name}")).alias(name) for name in names])
