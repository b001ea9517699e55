"""Jobs over downloaded HTML pages: the rows of the first matching data
table on each page, rows whose width differs from the header, and the table
written out as CSV under its header names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from kestrel.operators import extract as X
from kestrel.operators import quality as Q
from kestrel.session import fresh_dir
from kestrel.sources.sinks import read_csv_back, write_csv
from kestrel.tables import read_table

DATA_TABLE_CLASS = "wikitable sortable"


def extract_html_tables(spark: SparkSession, data_dir: str, css_class: str = DATA_TABLE_CLASS) -> DataFrame:
    """Header and row cells of the first matching table of every page."""
    return X.extract_html_table(read_table(spark, data_dir, "html_pages"), css_class)


def spanned_html_tables(spark: SparkSession, data_dir: str, css_class: str = DATA_TABLE_CLASS) -> DataFrame:
    """The same tables as full rectangular rows, with spanning cells at every place they cover."""
    return X.extract_spanned_table(read_table(spark, data_dir, "html_pages"), css_class)


def html_ragged_rows(spark: SparkSession, data_dir: str, css_class: str = DATA_TABLE_CLASS) -> DataFrame:
    """Extracted rows whose cell count differs from the header count."""
    return X.ragged_rows(extract_html_tables(spark, data_dir, css_class))


def html_table_to_csv(table_rows: DataFrame, headers: list[str], path: str) -> None:
    """Write the well-formed extracted rows as CSV: page id, row number, then
    one text column per header name. Rows whose width differs from the
    header are left out (``ragged_rows`` reports them)."""
    rows = table_rows.filter((F.size("cells") == F.size("headers")) & (F.size("headers") == len(headers)))
    write_csv(X.cells_by_header(rows, headers), path)


def html_table_csv(spark: SparkSession, data_dir: str, css_class: str = DATA_TABLE_CLASS,
                   path: str | None = None) -> DataFrame:
    """Extract the first matching table of every page, write the rows as CSV
    under the header names and return what reads back."""
    return tables_to_csv(extract_html_tables(spark, data_dir, css_class), path or fresh_dir(spark, "html-csv"))


def tables_to_csv(table_rows: DataFrame, path: str) -> DataFrame:
    """Write extracted rows to ``<path>/csv`` and return what reads back.

    The CSV has one column per header name that occurs on any page, upper and
    lower case taken as one; a page without it leaves the field null, and a
    name that a page repeats gets a number. Rows whose width differs from
    their header go to ``<path>/ragged`` as they are, so no row is lost. Only
    the column names are taken to the driver.
    """
    spark = table_rows.sparkSession
    # Pages are parsed once; everything below reads the staged rows.
    table_rows.write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    whole = F.size("cells") == F.size("headers")
    rows.filter(~whole).write.parquet(f"{path}/ragged")
    names = F.transform("headers", lambda h: F.when(F.trim(h) == "", F.lit("column")).otherwise(h))

    def numbered(name, place):
        same = F.size(F.filter(F.slice(names, F.lit(1), place + 1), lambda x: F.lower(x) == F.lower(name)))
        return F.when(same > 1, F.concat(name, F.lit(" ("), same.cast("string"), F.lit(")"))).otherwise(name)

    named = rows.filter(whole).select("page_id", "row_no", "cells", F.transform(names, numbered).alias("names"))
    columns = (named.select("names").distinct().select(F.posexplode("names").alias("place", "name"))
               .groupBy(F.lower("name").alias("key")).agg(F.min("place").alias("place"), F.min("name").alias("name"))
               .orderBy("place", "key").collect())
    keys = F.transform("names", F.lower)
    cells = [F.get("cells", F.array_position(keys, F.lit(c["key"])).cast("int") - 1).alias(c["name"]) for c in columns]
    write_csv(named.select("page_id", "row_no", *cells), f"{path}/csv")
    schema = StructType([StructField("page_id", LongType()), StructField("row_no", IntegerType()),
                         *[StructField(c["name"], StringType()) for c in columns]])
    return read_csv_back(spark, f"{path}/csv", schema)


#: Output column, header text and type of the company tables.
COMPANY_COLUMNS = (("rank", "Rank", "int"), ("name", "Name", "string"), ("industry", "Industry", "string"),
                   ("revenue_musd", "Revenue (USD millions)", "double"), ("growth_pct", "Revenue growth", "double"),
                   ("employees", "Employees", "bigint"), ("headquarters", "Headquarters", "string"))


def company_figures_of(table_rows: DataFrame) -> DataFrame:
    """Typed company figures of the extracted rows that are as wide as their
    header. Cells are found by header text (the first of a repeated one), in
    any column order; a missing header and text that is no number give null."""
    columns = []
    for name, header, kind in COMPANY_COLUMNS:
        place = F.array_position("headers", header).cast("int")
        cell = F.when(place > 0, F.get("cells", place - 1))
        cell = F.regexp_replace(F.regexp_replace(cell, r"\[[0-9]+\]", ""), r"(?U)^\s+|\s+\z", "")
        columns.append((cell if kind == "string" else Q.plain_number(cell, kind)).alias(name))
    return table_rows.filter(F.size("cells") == F.size("headers")).select("page_id", "row_no", *columns)


def company_figures(spark: SparkSession, data_dir: str, css_class: str = DATA_TABLE_CLASS) -> DataFrame:
    """The scraped company tables as typed rows, ready to compute with."""
    return company_figures_of(extract_html_tables(spark, data_dir, css_class))
