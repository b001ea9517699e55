"""Readers and writers round-trip awkward rows unchanged."""

from __future__ import annotations

import os

import pytest

from kestrel.operators.relational import flatten_struct, select_rename
from kestrel.sources import readers, sinks


def test_csv_round_trip_with_quotes_commas_breaks_and_spaces(spark, scratch_dir):
    rows = [(1, 'He said "hi", twice', "01-Jan-1990"), (2, "line\nbreak ", None), (3, "  padded  ", ""),
            (4, "plain", "x")]
    df = spark.createDataFrame(rows, "item_id bigint, title string, release_date string")
    path = os.path.join(scratch_dir, "csv")
    sinks.write_csv(df.coalesce(1), path)
    back = sinks.read_csv_back(spark, path, "item_id bigint, title string, release_date string")
    assert sorted(back.collect()) == sorted(df.collect())
    header = open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")][0]).readline()
    assert header.strip() == "item_id,title,release_date"


def test_text_scan_keeps_lines_exactly(spark, scratch_dir):
    values = ["", "\tlead", "trail  ", "é ü", "   "]
    path = os.path.join(scratch_dir, "text")
    spark.createDataFrame([(v,) for v in values], "value string").coalesce(1).write.text(path)
    assert sorted(r.value for r in readers.scan_text(spark, path).collect()) == sorted(values)


def test_delimited_scan_in_latin1_ignores_extra_fields(spark, scratch_dir):
    path = os.path.join(scratch_dir, "titles.txt")
    with open(path, "w", encoding="latin-1") as fh:
        fh.write("1|Café |01-Jan-1995\n2|Naïve|\n")
    df = readers.scan_delimited(spark, path, "item_id bigint, title string", sep="|", encoding="ISO-8859-1")
    assert sorted(tuple(r) for r in df.collect()) == [(1, "Café "), (2, "Naïve")]


def test_headerless_csv_with_declared_schema(spark, scratch_dir):
    path = os.path.join(scratch_dir, "w.csv")
    with open(path, "w") as fh:
        fh.write("ST1,20230101,TMIN,-12.5,,,X,0700\nST1,20230102,TMAX,,a,b,c,d\n")
    df = readers.scan_csv(spark, path, "station_id string, obs_date int, measure_type string, temperature float")
    assert [tuple(r) for r in df.collect()] == [("ST1", 20230101, "TMIN", -12.5), ("ST1", 20230102, "TMAX", None)]


def test_parse_lines_bad_fields_become_null(spark):
    df = spark.createDataFrame([("1, Ana ,x,3",), ("2,Bo",)], "value string")
    got = [tuple(r) for r in readers.parse_lines(df, ",", [("id", "bigint"), ("name", "string"), ("age", "int"),
                                                           ("friends", "int")]).collect()]
    assert got == [(1, " Ana ", None, 3), (2, "Bo", None, None)]


def test_records_folder_and_documents(spark, scratch_dir):
    recs = spark.createDataFrame([(bytearray(b"k"), bytearray(b'{"a": 1}'), "t", 0, 1),
                                  (None, bytearray(b"not json"), "t", 0, 2)],
                                 "key binary, value binary, topic string, partition int, offset bigint")
    sinks.write_records(recs.select("key", "value"), os.path.join(scratch_dir, "recs"))
    assert sinks.read_record_folder(spark, os.path.join(scratch_dir, "recs")).count() == 2
    sinks.export_documents(recs, os.path.join(scratch_dir, "docs"))
    docs = sinks.read_documents(spark, os.path.join(scratch_dir, "docs")).collect()
    assert [(d.doc_id, d.body) for d in docs] == [("t+0+1", '{"a": 1}')]


def test_catalog_tables_are_created_once_and_loaded_by_name(spark, scratch_dir):
    sinks.ensure_tables(spark, "kestrel_case", {"t": "a STRING, b INT"}, os.path.join(scratch_dir, "ns"))
    sinks.ensure_tables(spark, "kestrel_case", {"t": "a STRING, b INT"}, os.path.join(scratch_dir, "ns"))
    sinks.load_table(spark.createDataFrame([(2, "x")], "b int, a string"), "kestrel_case.t")
    assert [tuple(r) for r in spark.table("kestrel_case.t").collect()] == [("x", 2)]
    # a reset starts an empty table in a new folder and leaves the old files in place
    sinks.ensure_tables(spark, "kestrel_case", {"t": "a STRING, b INT"}, os.path.join(scratch_dir, "ns"), reset=True)
    assert spark.table("kestrel_case.t").count() == 0
    assert spark.read.parquet(os.path.join(scratch_dir, "ns", "t")).count() == 1


def test_header_csv_with_quoted_prose(spark, scratch_dir):
    path = os.path.join(scratch_dir, "series.csv")
    with open(path, "w") as fh:
        fh.write('Code,Long definition\nA1,"Says ""hi"", then\nmore"\nB2,plain\n')
    df = readers.scan_csv_header(spark, path)
    assert df.columns == ["Code", "Long definition"]
    assert sorted(tuple(r) for r in df.collect()) == [("A1", 'Says "hi", then\nmore'), ("B2", "plain")]
    renamed = select_rename(df, {"Long definition": "long_definition", "Code": "series_code"})
    assert renamed.columns == ["long_definition", "series_code"]
    nested = spark.createDataFrame([((1, (2,)),)], "d struct<a int, b struct<c int>>")
    assert [tuple(r) for r in flatten_struct(nested, {"a": "d.a", "c": "d.b.c"}).collect()] == [(1, 2)]


def test_broker_options():
    opts = readers.kafka_source_options({"kafka.bootstrap.servers": "b:9092", "subscribe": "users_created"},
                                        max_offsets_per_trigger=1000)
    assert opts["startingOffsets"] == "earliest" and opts["maxOffsetsPerTrigger"] == "1000"
    batch = readers.kafka_source_options({"subscribe": "t"}, streaming=False)
    assert batch["startingOffsets"] == "earliest" and batch["endingOffsets"] == "latest"
    with pytest.raises(ValueError):
        readers.kafka_source_options({"subscribe": "t", "startingOffsets": "latest"}, streaming=False)
    with pytest.raises(ValueError):
        readers.kafka_source_options({"kafka.bootstrap.servers": "b:9092"})
    sink = sinks.kafka_sink_options({"kafka.bootstrap.servers": "b:9092", "kafka.acks": "all", "topic": "t"},
                                    ["value"])
    assert sink["kafka.acks"] == "all"
    with pytest.raises(ValueError):
        sinks.kafka_sink_options({"kafka.bootstrap.servers": "b:9092"}, ["key", "value"])


def test_relational_sink_options():
    # made-up address and user for the test
    options = sinks.jdbc_sink_options("jdbc:postgresql://db.example/w", "wealth.figures", {"user": "u", "batchsize": "5"})
    assert options == {"url": "jdbc:postgresql://db.example/w", "dbtable": "wealth.figures", "user": "u", "batchsize": "5"}
    assert sinks.jdbc_sink_options("jdbc:x", "t")["batchsize"] == "10000"
    with pytest.raises(ValueError):
        sinks.jdbc_sink_options("postgresql://db.example/w", "t")
