"""Jobs over the people table (id, name, age, friends): averages and head
counts per age, age filters, a derived column, de-duplication and publishing
rows as keyed JSON records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.records import encode_json
from kestrel.operators import relational as R
from kestrel.session import fresh_dir
from kestrel.sources.sinks import read_record_folder, write_records
from kestrel.tables import read_table

PEOPLE_COLUMNS = ["id", "name", "age", "friends"]


def _people(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "people").select(*PEOPLE_COLUMNS)


def friends_by_age_of(people: DataFrame, scale: int = 2, half_even: bool = False) -> DataFrame:
    """Mean friends per age from integer sum and count partials, rounded
    exactly to ``scale`` decimals: half-up, or halves to the even neighbour."""
    means = R.avg_by(people, "age", "friends", "friends_avg", scale, half_even)
    return means.select(F.col("age").cast("int"), "friends_avg")


def friends_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average friends per age, half-up to two decimals."""
    return friends_by_age_of(_people(spark, data_dir))


FRIENDS_BY_AGE_SQL = """
SELECT age, CAST((sum(friends)::BIGINT * 200 + count(friends)) // (2 * count(friends)) AS DOUBLE) / 100
       AS friends_avg
FROM people GROUP BY age
"""


def friends_by_age_whole(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average friends per age as a whole number, halves to even."""
    return friends_by_age_of(_people(spark, data_dir), scale=0, half_even=True)


FRIENDS_BY_AGE_WHOLE_SQL = """
SELECT age, CAST(round_even(sum(friends)::DECIMAL(38,0) / count(friends)::DECIMAL(38,0), 0) AS DOUBLE) AS friends_avg
FROM people GROUP BY age
"""


def age_profile_of(people: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Head count per age; with a band only ``lo <= age <= hi`` counts."""
    rows = people.select("age")
    if lo is not None or hi is not None:
        rows = R.filter_between(rows, "age", lo, hi)
    return R.count_by(rows, "age").select(F.col("age").cast("int"), F.col("n").cast("bigint"))


def age_profile(spark: SparkSession, data_dir: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Head count per age, optionally within an age band."""
    return age_profile_of(_people(spark, data_dir), lo, hi)


AGE_PROFILE_SQL = """
SELECT age, count(*) AS n FROM people GROUP BY age
"""


def teen_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """People aged 13 to 19, selected by a SQL query over a temporary view."""
    return R.sql_over_view(_people(spark, data_dir), "people_view",
                           "SELECT id, name, age, friends FROM people_view WHERE age >= 13 AND age <= 19")


TEEN_PEOPLE_SQL = """
SELECT id, name, age, friends FROM people WHERE age BETWEEN 13 AND 19
"""


def under_21_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """People younger than 21 (null ages never match)."""
    return R.filter_compare(_people(spark, data_dir), "age", "<", 21)


UNDER_21_PEOPLE_SQL = """
SELECT id, name, age, friends FROM people WHERE age < 21
"""


def people_age_in_ten_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name and age plus ten."""
    people = R.derive_columns(_people(spark, data_dir), {"age_plus_10": F.col("age") + F.lit(10)})
    return people.select("name", F.col("age_plus_10").cast("int"))


PEOPLE_AGE_IN_TEN_YEARS_SQL = """
SELECT name, age + 10 AS age_plus_10 FROM people
"""


def distinct_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """People rows with exact repeats removed."""
    return R.distinct_rows(_people(spark, data_dir))


DISTINCT_PEOPLE_SQL = """
SELECT DISTINCT id, name, age, friends FROM people
"""


def people_records(people: DataFrame) -> DataFrame:
    """Record frame rows for people: key = id as text, value = the row as
    JSON with nulls written out, both as UTF-8 bytes."""
    return people.select(F.encode(F.col("id").cast("string"), "UTF-8").alias("key"),
                         encode_json("id", "name", "age", "friends").alias("value"))


def publish_people_records(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Publish every people row as a keyed JSON record to ``target`` (a
    record folder under the shared folder by default) and return what the
    target holds, decoded to text."""
    target = target or fresh_dir(spark, "people-records")
    write_records(people_records(_people(spark, data_dir)), target)
    return read_record_folder(spark, target).select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
