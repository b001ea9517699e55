"""Column functions on small hand-made rows, including awkward ones."""

from __future__ import annotations

import datetime as dt

from kestrel.functions import dates, numbers, records, text


def one(spark, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema)


def test_split_whitespace_keeps_case_and_punctuation(spark):
    row = one(spark, "\tÉté,  été x_y. ").select(text.split_whitespace("v").alias("t")).first()
    assert row.t == ["Été,", "été", "x_y."]


def test_split_words_unicode(spark):
    row = one(spark, "Été, été x_y.").select(text.split_words("v").alias("t")).first()
    assert row.t == ["été", "été", "x_y"]
    row = one(spark, "Été, été x_y.").select(text.split_words("v", keep_empty=True).alias("t")).first()
    assert row.t == ["été", "été", "x_y", ""]


def test_split_words_ascii(spark):
    df = one(spark, "Été, été x_y.")
    assert df.select(text.split_words_ascii("v").alias("t")).first().t == ["t", "t", "x_y"]
    kept = df.select(text.split_words_ascii("v", keep_empty=True).alias("t")).first().t
    assert kept == ["", "t", "t", "x_y", ""]
    assert one(spark, "").select(text.split_words_ascii("v", keep_empty=True).alias("t")).first().t == [""]


def test_strip_non_ascii(spark):
    assert one(spark, "café—ß1").select(text.strip_non_ascii("v").alias("t")).first().t == "caf1"


def test_normalize_delimiters(spark):
    rows = spark.createDataFrame([("Ana::Ruiz 41",), ("Ana, Ruiz",), (" Ana|41",), (None,)], "v string")
    got = [r.t for r in rows.select(text.normalize_delimiters("v").alias("t")).collect()]
    assert got == ["Ana,Ruiz,41", "Ana,,Ruiz", ",Ana,41", None]


def test_split_key_value_first_separator_only(spark):
    rows = spark.createDataFrame([("k:v:w",), ("plain",)], "v string")
    key, value = text.split_key_value("v", ":")
    got = [tuple(r) for r in rows.select(key, value).collect()]
    assert got == [("k", "v:w"), ("plain", None)]


def test_parse_day_month_uses_a_leap_year(spark):
    rows = spark.createDataFrame([("29-Feb",), ("31-Feb",), ("09-Mar",), ("junk",)], "v string")
    got = [r.d for r in rows.select(dates.parse_day_month("v").alias("d")).collect()]
    assert got == [dt.date(2000, 2, 29), None, dt.date(2000, 3, 9), None]


def test_day_month_text_round_trip(spark):
    df = spark.createDataFrame([(dt.date(1995, 3, 9),), (dt.date(1996, 12, 31),)], "d date")
    labels = [r.t for r in df.select(dates.day_month_text("d").alias("t")).collect()]
    assert labels == ["09-Mar", "31-Dec"]
    assert [r.m for r in df.select(dates.month_label(dates.day_month_text("d")).alias("m")).collect()] == ["Mar", "Dec"]


def test_tenths_celsius_to_fahrenheit(spark):
    rows = spark.createDataFrame([(-400.0,), (0.0,), (1000.0,)], "t float")
    got = [r.f for r in rows.select(numbers.round_value(numbers.tenths_c_to_f("t"), 2).alias("f")).collect()]
    assert got == [-40.0, 32.0, 212.0]


def test_exact_ratio_rounding(spark):
    rows = spark.createDataFrame([(107, 40), (5, 2), (7, 2), (2, 3), (-107, 40)], "s long, c long")
    out = rows.select(numbers.ratio_half_up("s", "c", 2).alias("up"),
                      numbers.ratio_half_even("s", "c").alias("even")).collect()
    assert [r.up for r in out] == [2.68, 2.5, 3.5, 0.67, -2.68]
    assert [r.even for r in out[:4]] == [3.0, 2.0, 4.0, 1.0]


def test_cosine_score_zero_denominator(spark):
    rows = spark.createDataFrame([(24, 25, 25), (0, 0, 25), (None, None, None)], "xy long, xx long, yy long")
    got = [r.s for r in rows.select(numbers.cosine_score("xy", "xx", "yy").alias("s")).collect()]
    assert round(got[0], 6) == 0.96 and got[1] == 0.0 and got[2] == 0.0


def test_utf8_text_replaces_invalid_bytes(spark):
    rows = spark.createDataFrame([(bytearray(b"a\xffb"),), (None,)], "b binary")
    assert [r.t for r in rows.select(records.utf8_text("b").alias("t")).collect()] == ["a�b", None]


def test_json_object_checks(spark):
    rows = spark.createDataFrame([('{"a": null}',), ("[1]",), ('{"a": 1',), (None,)], "v string")
    got = rows.select(records.is_json_object("v").alias("o"), records.json_has_field("v", "a").alias("h")).collect()
    assert [(r.o, r.h) for r in got] == [(True, True), (False, False), (False, False), (False, False)]


def test_encode_json_keeps_nulls(spark):
    rows = spark.createDataFrame([(1, None)], "id long, age int")
    value = rows.select(records.encode_json("id", "age", as_bytes=False).alias("j")).first().j
    assert value == '{"id":1,"age":null}'


def test_record_id_is_stable_and_uuid_shaped(spark):
    rows = spark.createDataFrame([("t", 0, 5), ("t", 0, 6)], "topic string, p int, o long")
    ids = [r.i for r in rows.select(records.record_id("topic", "p", "o").alias("i")).collect()]
    again = [r.i for r in rows.select(records.record_id("topic", "p", "o").alias("i")).collect()]
    assert ids == again and ids[0] != ids[1]
    assert [len(part) for part in ids[0].split("-")] == [8, 4, 4, 4, 12]


def test_format_address_null_when_a_part_is_missing(spark):
    schema = "loc struct<street struct<number string, name string>, city string, state string, country string>"
    rows = spark.createDataFrame([((("12", "Elm Row"), "C", "S", "N"),), ((("12", None), "C", "S", "N"),)], schema)
    got = [r.a for r in rows.select(records.format_address("loc").alias("a")).collect()]
    assert got == ["12 Elm Row, C, S, N", None]


def test_head_and_tail_size(spark):
    rows = spark.createDataFrame([(["1", "2", "3"],), (["5"],)], "a array<string>")
    head, tail = records.head_and_tail_size("a")
    assert [tuple(r) for r in rows.select(head, tail).collect()] == [("1", 2), ("5", 0)]


def test_money_conversion_rounds_half_up(spark):
    rows = spark.createDataFrame([(2.675,), (1.005,)], "x double")
    got = [str(r.m) for r in rows.select(numbers.to_money("x").alias("m")).collect()]
    assert got == ["2.68", "1.01"]


def test_half_even_at_a_scale(spark):
    rows = spark.createDataFrame([(2675, 1000), (2665, 1000), (1, 3)], "s long, c long")
    got = [r.v for r in rows.select(numbers.ratio_half_even("s", "c", 2).alias("v")).collect()]
    assert got == [2.68, 2.66, 0.33]


def test_only_whole_json_objects_count(spark):
    texts = ['{"a":1}', ' {"a":1} ', '{"a":1} junk', '{"a":1}}', '{"a":1},{"b":2}', '[1]', '', None, '{}']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    found = [r[0] for r in df.select(records.is_json_object("t")).collect()]
    assert found == [True, True, False, False, False, False, False, False, True]


def test_record_ids_tell_nulls_apart(spark):
    df = spark.createDataFrame([("x", None, "y"), ("x", "y", None)], "a string, b string, c string")
    assert len({r[0] for r in df.select(records.record_id("a", "b", "c")).collect()}) == 2
