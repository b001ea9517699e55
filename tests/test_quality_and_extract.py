"""Validation, dead letters and extraction on small made-up inputs."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from kestrel.operators import extract as X
from kestrel.operators import quality as Q
from kestrel.operators.html_tables import parse_first_table
from kestrel.plans import users


def test_sentinel_replacement(spark):
    df = spark.createDataFrame([("..",), ("1..2",), (None,)], "v string")
    assert [r.v for r in Q.replace_sentinel(df, ["v"]).collect()] == ["0", "1..2", None]


def test_number_cells(spark):
    cells = ["..", "", None, "1.5E+3", "-2.25", "1,234.5", " 7", "abc", "1.23456789"]
    df = spark.createDataFrame([(c,) for c in cells], "v string")
    value, bad = Q.clean_number("v")
    got = [(None if r.x is None else str(r.x), r.b) for r in df.select(value.alias("x"), bad.alias("b")).collect()]
    assert got == [("0.000000", False), (None, False), (None, False), ("1500.000000", False),
                   ("-2.250000", False), (None, True), (None, True), (None, True), ("1.234568", False)]


def test_first_valid_row_per_key_wins(spark):
    # in order: (A, bad), (A, 1), (A, 2), (null, 3)
    df = spark.createDataFrame([(0, "A", "bad"), (1, "A", "1"), (2, "A", "2"), (3, None, "3")],
                               "seq int, k string, v string")
    accepted, rejected = Q.enforce_constraints(df, numeric=["v"], key="k", order=["seq"])
    assert [(r.k, str(r.v)) for r in accepted.collect()] == [("A", "1.000000")]
    reasons = sorted((r.seq, r.reject_reason) for r in rejected.collect())
    assert reasons == [(0, "bad_number"), (2, "repeated_key"), (3, "null_key")]


def test_key_already_in_target_is_refused(spark):
    df = spark.createDataFrame([("A", 1), ("B", 2)], "k string, v int")
    held = spark.createDataFrame([("A",)], "k string")
    accepted, rejected = Q.enforce_key(df, "k", ["k"], existing=held)
    assert [r.k for r in accepted.collect()] == ["B"]
    assert [(r.k, r.reject_reason) for r in rejected.collect()] == [("A", "key_exists")]


def test_html_cell_text():
    html = ('<table class="nav"><tr><td>skip</td></tr></table>'
            '<table class="wikitable sortable extra"><tr><th>X</th></tr><tr><td>no</td></tr></table>'
            '<table class="wikitable sortable"><tr><th>Rank</th><th> Name </th></tr>'
            '<tr><td>1\n</td><td> <b>R</b>&amp;D <sup>[3]</sup>\n</td></tr>'
            '<tr><td>2</td></tr></table>'
            '<table class="wikitable sortable"><tr><th>Later</th></tr></table>')
    headers, rows = parse_first_table(html, "wikitable sortable")
    assert headers == ["Rank", "Name"]
    assert rows == [["1", "R&D [3]"], ["2"]]
    assert parse_first_table("<p>no table</p>", "wikitable sortable") is None


def test_html_extraction_job(spark):
    pages = spark.createDataFrame([
        (1, '<table class="wikitable sortable"><tr><th>A</th><th>B</th></tr><tr><td>x</td><td>y</td></tr>'
            '<tr><td>z</td></tr></table>'),
        (2, "<p>none</p>")], "page_id bigint, html string")
    rows = X.extract_html_table(pages)
    assert [(r.page_id, r.row_no, r.cells) for r in rows.orderBy("row_no").collect()] == [
        (1, 1, ["x", "y"]), (1, 2, ["z"])]
    assert [(r.row_no, r.n_cells, r.n_headers) for r in X.ragged_rows(rows).collect()] == [(2, 1, 2)]


def test_api_response_problems(spark):
    # made-up API bodies for the test
    full = ('{"results":[{"gender":"x","name":{"first":"F","last":"L"},"location":{"street":{"number":5,'
            '"name":"Elm"},"city":"C","state":"S","country":"N","postcode":12345},"email":null,'
            '"login":{"username":"u"},"dob":{"date":"d"},"registered":{"date":"r"},"phone":"p",'
            '"picture":{"medium":"m"}}]}')
    no_location = full.replace('"location":{"street":{"number":5,"name":"Elm"},"city":"C","state":"S",'
                               '"country":"N","postcode":12345},', "")
    null_date = full.replace('{"date":"d"}', '{"date":null}')
    bodies = [full, no_location, '{"error":"down"}', '{"results":[]}', full.replace("]}", ",7]}"), '{"results":["x"]}',
              full.replace('"phone":"p"', '"phone":"o","phone":"p"'), full + " junk", null_date, "[" + full + "]"]
    df = spark.createDataFrame([("t", 0, i, bytearray(body.encode())) for i, body in enumerate(bodies)],
                               "topic string, partition int, offset bigint, value binary")
    rows = X.classify_responses(df).orderBy("offset").collect()
    assert [r.error for r in rows] == [None, "missing_field", "malformed", "malformed", None, "missing_field", None,
                                       "malformed", None, "malformed"]
    assert rows[0].address == "5 Elm, C, S, N" and rows[0].post_code == "12345" and rows[0].email is None
    assert rows[1].address is None and rows[4].phone == "p" and rows[8].dob is None
    assert [r.offset for r in users.flatten_user_profiles_of(df).orderBy("offset").collect()] == [0, 1, 4, 5, 6, 8]
    assert users.api_dead_letters_of(df).count() == 6


def test_text_that_holds_a_profile_is_no_profile(spark):
    # made-up API bodies for the test
    profile = {"gender": "x", "name": {"first": "F", "last": "L"}, "email": "e", "login": {"username": "u"},
               "location": {"street": {"number": 5, "name": "Elm"}, "city": "C", "state": "S", "country": "N", "postcode": 1},
               "dob": {"date": "d"}, "registered": {"date": "r"}, "phone": "p", "picture": {"medium": "m"}}
    street = {**profile, "location": {**profile["location"], "street": json.dumps(profile["location"]["street"])}}
    elsewhere = {"info": {"results": ["x"]}, "results": [profile]}
    bodies = [{"results": [json.dumps(profile)]}, {"results": [street]}, elsewhere, {"results": json.dumps([profile])}]
    df = spark.createDataFrame([("t", 0, i, bytearray(json.dumps(body).encode())) for i, body in enumerate(bodies)],
                               "topic string, partition int, offset bigint, value binary")
    rows = X.classify_responses(df).orderBy("offset").collect()
    assert [r.error for r in rows] == ["missing_field", "missing_field", None, "malformed"]
    assert [(r.gender, r.address) for r in rows] == [(None, None), ("x", None), ("x", "5 Elm, C, S, N"), (None, None)]


def test_user_message_problems(spark):
    # made-up user messages for the test
    fields = ["id", "first_name", "last_name", "gender", "address", "post_code", "email", "username",
              "registered_date", "phone", "picture"]
    full = "{" + ", ".join(f'"{f}": "v"' for f in fields) + "}"
    df = spark.createDataFrame([(full,), (full.replace('"email": "v", ', ""),), (full.replace('"id": "v"', '"id": null'),),
                                ('{"id": "x"',)], "t string")
    got = [r.e for r in df.select(X.user_message_problem(F.col("t"), F.json_object_keys("t")).alias("e")).collect()]
    assert got == [None, "missing_field", "null_id", "malformed"]


def test_change_envelopes(spark):
    event = '{"id": 5, "type": "edit", "length": {"new": 3}}'
    envelope = '{"schema": {"type": "string"}, "payload": ' + '"' + event.replace('"', '\\"') + '"}'
    twice = envelope.replace('{"schema"', '{"schema": 1, "schema"')
    values = [envelope, event, "{broken", '{"payload": "[1]"}', envelope + "}", twice, event.replace('"', "'"), "7"]
    df = spark.createDataFrame([(0, i, bytearray(value.encode())) for i, value in enumerate(values)],
                               "partition int, offset bigint, value binary")
    got = [r.error for r in X.classify_events(df).orderBy("offset").collect()]
    assert got == [None, "no_envelope", "not_json", "bad_payload", "not_json", None, "not_json", "no_envelope"]
    bare = [r.error for r in X.classify_events(df, enveloped=False).orderBy("offset").collect()]
    assert bare == [None, None, "not_json", None, "not_json", None, "not_json", "bad_payload"]


def test_route_malformed_and_unwrap_envelope(spark):
    df = spark.createDataFrame([(0, 1, bytearray(b'{"a": 1, "b": "x"}')), (0, 2, bytearray(b'{"b": "y"}')),
                                (0, 3, bytearray(b"{oops"))], "partition int, offset bigint, value binary")
    good, bad = X.route_malformed(df, "a int, b string", required=["a"])
    assert [(r.offset, r.data.a, r.data.b) for r in good.collect()] == [(1, 1, "x")]
    assert sorted((r.offset, r.error) for r in bad.collect()) == [(2, "missing_field"), (3, "malformed")]
    env = spark.createDataFrame([(0, 1, bytearray(b'{"schema": {}, "payload": "{\\"id\\": 7}"}'))],
                                "partition int, offset bigint, value binary")
    assert [r.event.id for r in X.unwrap_envelope(env, "id bigint").collect()] == [7]
    assert X.unwrap_envelope(env, "id bigint", enveloped=False).count() == 1
