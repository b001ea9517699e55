"""The wealth-accounts load: three exports (countries, indicator series and
wide yearly figures) cleaned, validated and appended to three tables of one
catalog namespace, with refused rows set aside with a reason.

Tables are Parquet tables in the session catalog, created if absent; columns
are always matched by name. Every load returns the table as written, read
back from the catalog.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import quality as Q
from kestrel.operators import relational as R
from kestrel.session import fresh_dir
from kestrel.sources.sinks import ensure_tables, load_table
from kestrel.tables import read_table

#: Target tables: name -> column DDL.
WEALTH_TABLES = {
    "countries": "country_code STRING, short_name STRING, table_name STRING, long_name STRING, currency_unit STRING",
    "figures": ("country_name STRING, country_code STRING, indicator_name STRING, year_1995 DECIMAL(38,6), "
                "year_2000 DECIMAL(38,6), year_2005 DECIMAL(38,6), year_2010 DECIMAL(38,6), "
                "year_2015 DECIMAL(38,6)"),
    "series": "series_code STRING, topic STRING, indicator_name STRING, long_definition STRING",
}

#: Year columns of the figures export and their target names.
YEAR_COLUMNS = (("yr1995", "year_1995"), ("yr2000", "year_2000"), ("yr2005", "year_2005"),
                ("yr2010", "year_2010"), ("yr2015", "year_2015"))

FIGURE_SOURCE_COLUMNS = ["country_name", "country_code", "series_name", "series_code",
                         *[src for src, _ in YEAR_COLUMNS]]


@dataclass
class Target:
    """Where a load writes: a catalog namespace, its location, and a folder
    for refused rows."""
    namespace: str
    location: str
    rejects: str

    def table(self, name: str) -> str:
        return f"`{self.namespace}`.`{name}`"


def new_target(spark: SparkSession, namespace: str | None = None) -> Target:
    """A fresh namespace under the shared folder (one per run unless named)."""
    base = fresh_dir(spark, "wealth")
    return Target(namespace or f"wealth_{uuid.uuid4().hex[:10]}", f"{base}/warehouse", f"{base}/rejects")


def prepare(spark: SparkSession, target: Target, reset: bool = False) -> None:
    """Create the namespace and the three tables of a target if absent."""
    ensure_tables(spark, target.namespace, WEALTH_TABLES, target.location, reset=reset)


# -- countries -------------------------------------------------------------


def clean_countries(countries: DataFrame, existing: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The five loaded country columns; rows with a null code, a code an
    earlier row holds, or a code already in the table are refused."""
    rows = R.select_rename(countries, {"code": "country_code", "short_name": "short_name", "table_name": "table_name",
                                       "long_name": "long_name", "currency_unit": "currency_unit"})
    return Q.enforce_key(rows, "country_code", ["country_code"], existing=existing)


def load_countries(spark: SparkSession, countries: DataFrame, target: Target) -> tuple[int, int]:
    """Validate and append countries; returns (rows loaded, rows refused)."""
    table = target.table("countries")
    accepted, rejected = clean_countries(countries, existing=spark.table(table))
    refused = _counted(rejected, lambda df: df.write.mode("append").parquet(f"{target.rejects}/countries"))
    loaded = _counted(accepted, lambda df: load_table(df, table))
    return loaded, refused


def load_wealth_countries(spark: SparkSession, data_dir: str, target: Target | None = None) -> DataFrame:
    """Load the country export into a (new) target and return the table."""
    target = target or new_target(spark)
    prepare(spark, target)
    load_countries(spark, read_table(spark, data_dir, "wealth_countries"), target)
    return spark.table(target.table("countries"))


def wealth_country_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country rows the load refuses (null or repeated code), with the
    reason, as loaded into an empty table."""
    return clean_countries(read_table(spark, data_dir, "wealth_countries"))[1]


WEALTH_COUNTRY_REJECTS_SQL = """
SELECT code AS country_code, short_name, table_name, long_name, currency_unit, 'null_key' AS reject_reason
FROM wealth_countries WHERE code IS NULL
"""


LOAD_WEALTH_COUNTRIES_SQL = """
SELECT code AS country_code, short_name, table_name, long_name, currency_unit FROM wealth_countries
WHERE code IS NOT NULL
"""


# -- figures -----------------------------------------------------------------


def validate_figures(figures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted rows (typed, missing marker as 0) and refused rows (as given,
    with ``reject_reason``); rows whose nine columns are all null are
    dropped as blank."""
    rows = figures.select(*FIGURE_SOURCE_COLUMNS).filter(~Q.all_null(FIGURE_SOURCE_COLUMNS))
    accepted, rejected = Q.enforce_constraints(rows, numeric=[src for src, _ in YEAR_COLUMNS])
    return R.select_rename(accepted, {"country_name": "country_name", "country_code": "country_code",
                                      "series_name": "indicator_name", **dict(YEAR_COLUMNS)}), rejected


def load_figures(spark: SparkSession, figures: DataFrame, target: Target) -> tuple[int, int]:
    """Validate and append figures; returns (rows loaded, rows refused)."""
    table = target.table("figures")
    accepted, rejected = validate_figures(figures)
    refused = _counted(rejected, lambda df: df.write.mode("append").parquet(f"{target.rejects}/figures"))
    loaded = _counted(accepted, lambda df: load_table(df, table))
    return loaded, refused


def load_wealth_figures(spark: SparkSession, data_dir: str, target: Target | None = None) -> DataFrame:
    """Load the figures export into a (new) target and return the table."""
    target = target or new_target(spark)
    prepare(spark, target)
    load_figures(spark, read_table(spark, data_dir, "wealth_figures"), target)
    return spark.table(target.table("figures"))


def wealth_figure_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The figures rows the load refuses, as given, with the reason."""
    return validate_figures(read_table(spark, data_dir, "wealth_figures"))[1]


_FIGURE_CELLS = """
WITH f AS (SELECT * FROM wealth_figures
           WHERE NOT (country_name IS NULL AND country_code IS NULL AND series_name IS NULL AND series_code IS NULL
                      AND yr1995 IS NULL AND yr2000 IS NULL AND yr2005 IS NULL AND yr2010 IS NULL AND yr2015 IS NULL)),
j AS (SELECT *, (""" + " OR ".join(
    f"coalesce(NOT ({c} IS NULL OR {c} = '' OR {c} = '..' OR regexp_full_match({c}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')), false)"
    for c, _ in YEAR_COLUMNS) + """) AS bad FROM f)
"""

WEALTH_FIGURE_REJECTS_SQL = _FIGURE_CELLS + """
SELECT country_name, country_code, series_name, series_code, yr1995, yr2000, yr2005, yr2010, yr2015,
       'bad_number' AS reject_reason
FROM j WHERE bad
"""

LOAD_WEALTH_FIGURES_SQL = _FIGURE_CELLS + "SELECT country_name, country_code, series_name AS indicator_name, " + ", ".join(
    f"coalesce(TRY_CAST(CASE WHEN {c} = '..' THEN '0' WHEN {c} = '' THEN NULL ELSE {c} END AS DECIMAL(38,6)), "
    f"CAST(CASE WHEN {c} = '..' THEN '0' WHEN {c} = '' THEN NULL ELSE {c} END AS DOUBLE)::DECIMAL(38,6)) AS {d}"
    for c, d in YEAR_COLUMNS) + " FROM j WHERE NOT bad"


def wealth_growth_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median yearly growth from 1995 to 2015 of each indicator among the countries of a region.

    Rows count if the load accepts them, their country has a region and both
    years have figures above zero; missing figures stay missing.
    """
    rows = read_table(spark, data_dir, "wealth_figures")
    bad = reduce(or_, [Q.clean_number(src)[1] for src, _ in YEAR_COLUMNS])
    figures = Q.replace_sentinel(rows.filter(~bad), ["yr1995", "yr2015"], value=None)
    first, last = (F.col(src).try_cast("double") for src in ("yr1995", "yr2015"))
    regions = read_table(spark, data_dir, "wealth_countries").select(F.col("code").alias("country_code"), "region")
    grown = (R.broadcast_lookup(figures, regions, "country_code", "region")
             .filter(F.col("region").isNotNull() & (first > 0) & (last > 0))
             .withColumn("growth", F.pow(last / first, F.lit(1 / 20)) - 1))
    return grown.groupBy("region", "series_code").agg(F.count("*").alias("n"), F.median("growth").alias("median_growth"))


_AS_DOUBLE = "TRY_CAST(CASE WHEN {0} NOT IN ('..', '') THEN {0} END AS DOUBLE)"
WEALTH_GROWTH_BY_REGION_SQL = _FIGURE_CELLS + f"""
, g AS (SELECT c.region, j.series_code, {_AS_DOUBLE.format("yr1995")} AS a, {_AS_DOUBLE.format("yr2015")} AS b
        FROM j JOIN wealth_countries c ON c.code = j.country_code WHERE NOT bad AND c.region IS NOT NULL)
SELECT region, series_code, count(*) AS n, median(pow(b / a, 1 / 20.0) - 1) AS median_growth
FROM g WHERE a > 0 AND b > 0 GROUP BY region, series_code
"""


# -- series ------------------------------------------------------------------


def clean_series(series: DataFrame) -> DataFrame:
    """The four loaded series columns, mapped by name."""
    return R.select_rename(series, {"code": "series_code", "topic": "topic", "indicator_name": "indicator_name",
                                    "long_definition": "long_definition"})


def load_series(spark: SparkSession, series: DataFrame, target: Target) -> tuple[int, int]:
    """Append series rows; returns (rows loaded, 0)."""
    table = target.table("series")
    return _counted(clean_series(series), lambda df: load_table(df, table)), 0


def load_wealth_series(spark: SparkSession, data_dir: str, target: Target | None = None) -> DataFrame:
    """Load the series export into a (new) target and return the table."""
    target = target or new_target(spark)
    prepare(spark, target)
    load_series(spark, read_table(spark, data_dir, "wealth_series"), target)
    return spark.table(target.table("series"))


LOAD_WEALTH_SERIES_SQL = """
SELECT code AS series_code, topic, indicator_name, long_definition FROM wealth_series
"""


# -- the whole model -----------------------------------------------------------


def load_wealth_model(spark: SparkSession, data_dir: str, target: Target | None = None,
                      reset: bool = False) -> DataFrame:
    """Load the three exports into one namespace; one row per target table
    with the rows written and the rows refused."""
    target = target or new_target(spark)
    prepare(spark, target, reset=reset)
    counts = {
        "countries": load_countries(spark, read_table(spark, data_dir, "wealth_countries"), target),
        "figures": load_figures(spark, read_table(spark, data_dir, "wealth_figures"), target),
        "series": load_series(spark, read_table(spark, data_dir, "wealth_series"), target),
    }
    return spark.createDataFrame([(name, loaded, refused) for name, (loaded, refused) in counts.items()],
                                 "target_table string, rows_loaded bigint, rows_rejected bigint")


def _counted(df: DataFrame, write) -> int:
    """Run ``write`` on ``df`` and return the number of rows written, counted
    while the rows are written (no second pass over the data or the table)."""
    seen = Observation(f"written-{uuid.uuid4().hex[:8]}")
    write(df.observe(seen, F.count(F.lit(1)).alias("n")))
    return seen.get["n"]


# -- one long table ------------------------------------------------------------

#: Header names of the export files and the names used here.
FIGURE_HEADERS = {"Country Name": "country_name", "Country Code": "country_code", "Series Name": "series_name",
                  "Series Code": "series_code", **{f"{src[2:]} [{src.upper()}]": src for src, _ in YEAR_COLUMNS}}


def wealth_by_year(figures: DataFrame, countries: DataFrame, rejects: str | None = None) -> DataFrame:
    """Each country's indicator values, one row per accepted figures row and year.

    Both frames carry the header names of the export files. Figures are
    accepted, refused and made numeric as for the catalog load; refused rows
    go to the ``rejects`` folder with their reason. A country brings its short
    name and currency; of several with one code, the first by those values.
    """
    renamed = figures.select(*[F.col(f"`{header}`").alias(name) for header, name in FIGURE_HEADERS.items()])
    accepted, rejected = validate_figures(renamed)
    if rejects:
        rejected.write.mode("append").parquet(rejects)
    of_country = (countries.filter(F.col("Code").isNotNull()).groupBy(F.col("Code").alias("country_code"))
                  .agg(F.min(F.struct(F.col("Short Name").alias("short_name"),
                                      F.col("Currency Unit").alias("currency_unit"))).alias("c")))
    years = F.explode(F.array(*[F.struct(F.lit(int(src[2:])).alias("year"), F.col(dst).alias("value"))
                                for src, dst in YEAR_COLUMNS])).alias("y")
    return (accepted.join(of_country, "country_code", "left")
            .select("country_code", "country_name", "c.short_name", "c.currency_unit", "indicator_name", years)
            .select("country_code", "country_name", "short_name", "currency_unit", "indicator_name", "y.year", "y.value"))
