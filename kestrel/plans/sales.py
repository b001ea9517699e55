"""Reports over purchase lines and dated revenue rows, and the line-level
cleaning of raw delimited text.

These take the prepared DataFrames (``purchases``: customer_id, amount;
``revenue``: order_key, revenue, day_month; text ``lines``), so they serve any
source that can produce those columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.dates import parse_day_month
from kestrel.functions.text import normalize_delimiters
from kestrel.operators.relational import sum_by, window_sum
from kestrel.sources.readers import parse_lines, split_fields

#: Upper bound on distinct calendar days of one year-less calendar, plus the
#: null day: the per-day totals of ``running_revenue`` never exceed it.
MAX_DAYS = 367


def customer_spend(purchases: DataFrame) -> DataFrame:
    """Exact total amount per customer (decimal sum, partial per task)."""
    return sum_by(purchases, "customer_id", "amount", "amount_spent").select(
        "customer_id", F.col("amount_spent").cast("decimal(28,2)"))


def _dated(revenue: DataFrame) -> DataFrame:
    date = parse_day_month(F.col("day_month"), 2000)
    return revenue.withColumn("date", date).withColumn("month", F.month("date"))


def monthly_revenue(revenue: DataFrame) -> DataFrame:
    """Exact revenue total per calendar month; unreadable dates form the null
    month."""
    return sum_by(_dated(revenue), "month", "revenue", "total").select(
        F.col("month").cast("int"), F.col("total").cast("decimal(28,2)"))


def running_revenue(revenue: DataFrame) -> DataFrame:
    """Each revenue row with the running total of its month up to and
    including its date (all rows of the same date counted together).

    Rows are first reduced to per-day totals (at most ``MAX_DAYS`` rows, a
    map-side combined aggregate), the running sum is a window over those
    few rows, and the day totals are broadcast back to the rows. No month's
    rows are ever sorted or gathered in one task, however many there are.
    """
    dated = _dated(revenue)
    days = sum_by(dated, ["month", "date"], "revenue", "day_total")
    running = window_sum(days, "month", "date", "day_total", "running_total").select(
        F.col("month").alias("_month"), F.col("date").alias("_date"),
        F.col("running_total").cast("decimal(28,2)").alias("running_total"))
    same_day = dated["month"].eqNullSafe(running["_month"]) & dated["date"].eqNullSafe(running["_date"])
    return (dated.join(F.broadcast(running), same_day, "left")
            .select(F.col("order_key").cast("bigint"), F.col("month").cast("int"),
                    F.col("revenue").cast("decimal(18,2)"), "running_total"))


def clean_mixed_delimiters(lines: DataFrame, key: str = "id", col: str = "value",
                           fields: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """Every run of characters other than ASCII letters, digits and commas
    becomes one comma; null stays null. With ``fields`` (``(name, type)`` by
    position) the cleaned line is also split at commas into typed columns, a
    field that does not fit its type becoming null."""
    cleaned = lines.select(key, normalize_delimiters(col).alias(col))
    if not fields:
        return cleaned
    return cleaned.select(key, col, *split_fields(col, ",", fields))


#: Fields of a raw people line, by position, with their types.
PEOPLE_LINE_FIELDS = (("id", "bigint"), ("name", "string"), ("age", "int"), ("friends", "int"))


def parse_people_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    """Comma-separated people lines as typed columns; a field that is not a
    valid integer becomes null."""
    return parse_lines(lines, ",", PEOPLE_LINE_FIELDS, col=col)
