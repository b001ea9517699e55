"""General DataFrame operators: projection, filters, aggregates, windows,
ordering, lookups and joins.

Each takes and returns a DataFrame and only declares the plan, so Catalyst
prunes columns and pushes filters into the scan, and aggregates run with a
map-side partial step before their shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.numbers import ratio_half_even, ratio_half_up
from kestrel.functions.util import as_col

#: Upper bound on the rows of a dimension that may be broadcast to every
#: executor (dimensions here are narrow: an id and a name or a few short
#: fields, so this stays within tens of megabytes). Above it the join falls
#: back to a shuffle join.
BROADCAST_MAX_ROWS = 1_000_000


def _names(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


# -- projection and filters ---------------------------------------------------

def select_rename(df: DataFrame, mapping: Mapping[str, str] | Sequence[tuple[str, str]]) -> DataFrame:
    """Keep, order and rename columns: ``{source: target}`` in output order.
    Names may hold spaces and brackets."""
    pairs = mapping.items() if isinstance(mapping, Mapping) else mapping
    return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in pairs])


def derive_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Add or replace computed columns."""
    return df.withColumns(dict(exprs))


_OPS: dict[str, Callable[[Column, object], Column]] = {
    "==": lambda c, v: c == v, "!=": lambda c, v: c != v, "<": lambda c, v: c < v,
    "<=": lambda c, v: c <= v, ">": lambda c, v: c > v, ">=": lambda c, v: c >= v,
}


def flatten_struct(df: DataFrame, paths: Mapping[str, str], keep: Sequence[str] = ()) -> DataFrame:
    """Lift nested fields to top-level columns: ``{output name: dotted path}``
    (for example ``{"city": "data.location.city"}``); a missing part gives
    null."""
    return df.select(*keep, *[F.col(path).alias(name) for name, path in paths.items()])


def filter_compare(df: DataFrame, col: str, op: str, value) -> DataFrame:
    """Rows where ``col op value``; a null never matches."""
    return df.filter(_OPS[op](F.col(col), F.lit(value)))


def filter_between(df: DataFrame, col: str, lo=None, hi=None) -> DataFrame:
    """Rows with ``lo <= col <= hi``; an absent bound is open."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(col) >= lo)
    if hi is not None:
        cond = cond & (F.col(col) <= hi)
    return df.filter(cond)


def sql_over_view(df: DataFrame, name: str, query: str) -> DataFrame:
    """Register ``df`` as a temporary view and run a SQL query over it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(query)


def filter_contains(df: DataFrame, col: str, text: str) -> DataFrame:
    """Rows whose ``col`` contains ``text`` (case-sensitive)."""
    return df.filter(F.col(col).contains(text))


def drop_empty(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is not the empty string."""
    return df.filter(F.col(col) != "")


def lookup_by_key(df: DataFrame, key: str, value, cols: Sequence[str]) -> DataFrame:
    """The rows whose ``key`` equals ``value``, with ``cols``."""
    return df.filter(F.col(key) == F.lit(value)).select(*cols)


# -- aggregates -------------------------------------------------------------

def count_by(df: DataFrame, keys, name: str = "n") -> DataFrame:
    """Rows per key; null keys form one group."""
    return df.groupBy(*_names(keys)).agg(F.count(F.lit(1)).alias(name))


def avg_by(df: DataFrame, keys, col: str, name: str = "avg", scale: int | None = None,
           half_even: bool = False) -> DataFrame:
    """Mean of ``col`` per key, from sum and count partials. Means of whole
    numbers can be rounded exactly to ``scale`` decimals: half-up, or halves to
    the even neighbour."""
    if scale is None:
        return df.groupBy(*_names(keys)).agg(F.avg(col).alias(name))
    sums = df.groupBy(*_names(keys)).agg(F.sum(col).alias("_sum"), F.count(col).alias("_count"))
    mean = (ratio_half_even if half_even else ratio_half_up)("_sum", "_count", scale)
    return sums.select(*_names(keys), mean.alias(name))


def min_by_key(df: DataFrame, keys, col: str, name: str | None = None) -> DataFrame:
    """Minimum of ``col`` per key (a map-side combined aggregate)."""
    return df.groupBy(*_names(keys)).agg(F.min(col).alias(name or col))


def max_by_key(df: DataFrame, keys, col: str, name: str | None = None) -> DataFrame:
    """Maximum of ``col`` per key (a map-side combined aggregate)."""
    return df.groupBy(*_names(keys)).agg(F.max(col).alias(name or col))


def sum_by(df: DataFrame, keys, col: str, name: str | None = None) -> DataFrame:
    """Sum of ``col`` per key (a map-side combined aggregate)."""
    return df.groupBy(*_names(keys)).agg(F.sum(col).alias(name or col))


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Remove repeated rows (over ``cols`` when given); nulls compare equal."""
    return (df.select(*cols) if cols else df).distinct()


def count_rows(df: DataFrame, name: str = "n") -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


# -- windows ----------------------------------------------------------------

def window_sum(df: DataFrame, partition, order, col: str, name: str = "running_total") -> DataFrame:
    """Sum of ``col`` over the rows of the same partition ordered on or before
    this row, peers (equal order values) included: the default RANGE frame."""
    w = (Window.partitionBy(*_names(partition)).orderBy(*_names(order))
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(name, F.sum(col).over(w))


# -- ordering -----------------------------------------------------------------

def sort_rows(df: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    """A total order; callers end ``by`` with a unique key."""
    return df.orderBy(*by)


def top_k(df: DataFrame, by: Sequence[Column | str], k: int = 10) -> DataFrame:
    """The first ``k`` rows in the order ``by`` (planned as a per-partition
    top-k followed by a merge of k rows per partition, never a full sort)."""
    return df.orderBy(*by).limit(k)


def extreme_row(df: DataFrame, col: str, tie: str, largest: bool = True) -> DataFrame:
    """The single row with the largest (or smallest) ``col``, ties broken by the
    smaller ``tie``."""
    order = F.col(col).desc() if largest else F.col(col).asc()
    return df.orderBy(order, F.col(tie).asc()).limit(1)


def first_rows(df: DataFrame, order: Sequence[Column | str], n: int = 10) -> DataFrame:
    """The leading ``n`` rows of a table in a stated order."""
    return df.orderBy(*order).limit(n)


def top_k_per_group(df: DataFrame, group, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group.

    ``row_number() <= k`` lets the optimizer insert a per-partition group
    limit before the shuffle, so a hot group sends at most k rows per map
    task instead of all of its rows.
    """
    w = Window.partitionBy(*_names(group)).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k)


# -- joins ------------------------------------------------------------------

def fits_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``dim`` has at most ``max_rows`` rows. Each task counts its own
    rows, so only counts move."""
    return dim.count() <= max_rows


def broadcast_lookup(df: DataFrame, dim: DataFrame, key: str, value_cols: Sequence[str] | str,
                     max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Left join that attaches columns of a dimension unique on ``key``.

    The dimension is broadcast only after its row count is checked against
    ``max_rows``; a larger one is joined with a shuffle (and adaptive
    execution may still broadcast it when it turns out small).
    """
    side = dim.select(key, *_names(value_cols))
    if fits_broadcast(side, max_rows):
        side = F.broadcast(side)
    return df.join(side, on=key, how="left")


def attach_to_few(few: DataFrame, dim: DataFrame, key: str, value_cols: Sequence[str] | str) -> DataFrame:
    """Left-attach dimension columns to a result of a few rows (a top-k, one
    extreme row).

    The few rows are the broadcast side of a semi-join that picks their
    dimension rows while the dimension streams past (never shuffled or
    collected, whatever its size); the picked rows, at most one per key of
    a dimension unique on ``key``, are broadcast back to the few rows.
    """
    side = dim.select(key, *_names(value_cols))
    picked = side.join(F.broadcast(few.select(key).distinct()), key, "left_semi")
    return few.join(F.broadcast(picked), key, "left")


def join_names(df: DataFrame, names: DataFrame, on: str, names_key: str | None = None) -> DataFrame:
    """Inner equi-join to a name table; rows without a name drop out. Both
    keys are cast to bigint first, so text and integer ids agree."""
    names_key = names_key or on
    n = names.withColumn(names_key, F.col(names_key).cast("bigint"))
    if names_key != on:
        n = n.withColumnRenamed(names_key, on)
    return df.withColumn(on, F.col(on).cast("bigint")).join(n, on=on, how="inner")


def rows_at_minimum(df: DataFrame, col: str) -> DataFrame:
    """Every row tied at the global minimum of ``col``, in one plan: a
    semi-join to the one-row minimum, which is broadcast (one row by
    construction)."""
    lo = df.agg(F.min(col).alias(col))
    return df.join(F.broadcast(lo), on=col, how="left_semi")


# -- user functions and explode ------------------------------------------

def map_with_udf(df: DataFrame, col: str, fn: Callable, return_type: str = "string",
                 name: str | None = None, lookup: Mapping | None = None) -> DataFrame:
    """Apply a Python function to one column with an Arrow-batched UDF.

    With ``lookup`` (a small dictionary) the function is called as
    ``fn(value, lookup)``; the dictionary is shipped once per executor as a
    broadcast variable rather than with every task. This is the slow path: a
    join (``broadcast_lookup``) serves lookups better.
    """
    if lookup is None:
        f = F.udf(fn, return_type, useArrow=True)
    else:
        shared = df.sparkSession.sparkContext.broadcast(dict(lookup))
        f = F.udf(lambda value: fn(value, shared.value), return_type, useArrow=True)
    return df.withColumn(name or col, f(F.col(col)))


def explode_tokens(df: DataFrame, tokens: Column, name: str = "word",
                   keep: Iterable[str] = ()) -> DataFrame:
    """One row per array element."""
    return df.select(*keep, F.explode(tokens).alias(name))
