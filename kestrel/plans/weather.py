"""Jobs over daily station observations: extreme temperatures per station in
degrees Fahrenheit and a substring filter on the measure type.

The measure filter and the column choice reach the Parquet scan; the
aggregate keeps only one running minimum or maximum per station and task
before its shuffle, so a station holding a large share of all rows costs no
more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.numbers import round_value, tenths_c_to_f
from kestrel.operators import relational as R
from kestrel.tables import read_table


def _weather(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "weather")


def station_extreme_temperature(weather: DataFrame, measure: str, largest: bool) -> DataFrame:
    """Per station, the lowest (or highest) non-null value of ``measure``
    rows, converted from tenths of a degree Celsius to degrees Fahrenheit after
    the aggregate and rounded half-up to 2 decimals."""
    rows = weather.filter(F.col("measure_type") == measure).select("station_id", "temperature")
    agg = (R.max_by_key if largest else R.min_by_key)(rows, "station_id", "temperature", "t")
    return agg.select("station_id", round_value(tenths_c_to_f("t"), 2).alias("temp_f"))


def station_min_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest minimum temperature per station in degrees Fahrenheit."""
    return station_extreme_temperature(_weather(spark, data_dir), "TMIN", largest=False)


def station_max_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest maximum temperature per station in degrees Fahrenheit."""
    return station_extreme_temperature(_weather(spark, data_dir), "TMAX", largest=True)


STATION_MIN_TEMPERATURE_SQL = """
SELECT station_id, round(CAST(min(temperature) AS DOUBLE) * 0.1 * 1.8 + 32, 2) AS temp_f
FROM weather WHERE measure_type = 'TMIN' GROUP BY station_id
"""

STATION_MAX_TEMPERATURE_SQL = """
SELECT station_id, round(CAST(max(temperature) AS DOUBLE) * 0.1 * 1.8 + 32, 2) AS temp_f
FROM weather WHERE measure_type = 'TMAX' GROUP BY station_id
"""


def observations_matching(spark: SparkSession, data_dir: str, text: str = "TMIN") -> DataFrame:
    """Observations whose measure type contains ``text`` (case-sensitive)."""
    rows = _weather(spark, data_dir).select("station_id", "obs_date", "measure_type", "temperature")
    return R.filter_contains(rows, "measure_type", text)


OBSERVATIONS_MATCHING_SQL = """
SELECT station_id, obs_date, measure_type, temperature FROM weather WHERE contains(measure_type, 'TMIN')
"""
