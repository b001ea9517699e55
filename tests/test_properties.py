"""Laws the jobs promise, checked on generated inputs."""

from __future__ import annotations

import datetime as dt
import random
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kestrel.functions import text as T
from kestrel.operators import graph as G
from kestrel.operators import quality as Q
from kestrel.operators import records as REC
from kestrel.plans import wealth
from kestrel.sources.readers import RECORD_SCHEMA

FEW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.sampled_from(["a", "b", "c", "hot"])
values = st.one_of(st.none(), st.text(alphabet="xyz=1", max_size=4))


@FEW
@given(st.lists(st.tuples(keys, values, st.integers(0, 2)), min_size=1, max_size=25))
def test_compaction_is_idempotent(spark, rows):
    recs = [(bytearray(k.encode()), None if v is None else bytearray(v.encode()), "t", p, i,
             dt.datetime(2024, 3, 1), 0) for i, (k, v, p) in enumerate(rows)]
    df = spark.createDataFrame(recs, RECORD_SCHEMA)
    once = REC.compact_records(df, "t", drop_tombstones=False)
    again = once.select(F.encode("key", "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value"),
                        "topic", "partition", "offset", "timestamp", F.lit(0).alias("timestamp_type"))
    twice = REC.compact_records(again, "t", drop_tombstones=False)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    live = {(r.partition, r.key) for r in REC.compact_records(df, "t").collect()}
    latest = {}
    for i, (k, v, p) in enumerate(rows):
        latest[(p, k)] = v
    assert live == {key for key, v in latest.items() if v is not None}


cells = st.one_of(st.none(), st.sampled_from(["..", "", "1", "-2.5", "1e3", "1,234.5", " 7", "x"]))


@FEW
@given(st.lists(st.tuples(*([st.sampled_from(["A", None])] * 4), *([cells] * 5)), min_size=1, max_size=20))
def test_accepted_plus_rejected_is_every_non_blank_row(spark, rows):
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in wealth.FIGURE_SOURCE_COLUMNS))
    accepted, rejected = wealth.validate_figures(df)
    non_blank = sum(1 for r in rows if any(v is not None for v in r))
    assert accepted.count() + rejected.count() == non_blank


@FEW
@given(st.lists(st.lists(st.integers(1, 9), min_size=1, max_size=6), min_size=1, max_size=15),
       st.lists(st.booleans(), min_size=15, max_size=15))
def test_degrees_sum_to_neighbour_tokens(spark, lines, trailing):
    text = [" ".join(map(str, ln)) + (" " if t else "") for ln, t in zip(lines, trailing)]
    df = spark.createDataFrame([(v,) for v in text], "value string")
    total = sum(r.degree for r in G.vertex_degrees(G.parse_adjacency(df)).collect())
    assert total == sum(len(ln) - 1 for ln in lines)


ALPHABET = "aZé ÉßΣσςПжγΩ1²_-’'.,—\t x9ë"


def _python_tokens(s):
    unicode_words = [t for t in re.split(r"\W+", s.lower()) if t]
    ascii_words = [t.lower() for t in re.split(r"[^A-Za-z0-9_]+", s) if t]
    spaces = s.split()
    return unicode_words, ascii_words, spaces


@FEW
@given(st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=8))
def test_tokenizers_agree_with_python_definitions(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "v string")
    got = df.select(T.split_words("v").alias("u"), T.split_words_ascii("v").alias("a"),
                    T.split_whitespace("v").alias("w")).collect()
    for line, row in zip(lines, got):
        unicode_words, ascii_words, spaces = _python_tokens(line)
        assert row.u == unicode_words
        assert row.a == ascii_words
        assert row.w == spaces


@FEW
@given(st.lists(st.tuples(st.sampled_from(["A", "B", "hot", None]), st.integers(0, 5)), min_size=1, max_size=25))
def test_primary_key_check_accounts_for_every_row(spark, rows):
    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(rows)], "seq int, k string, v int")
    accepted, rejected = Q.enforce_key(df, "k", ["seq"])
    got = [(r.seq, r.k) for r in accepted.collect()]
    assert accepted.count() + rejected.count() == len(rows)
    assert len({k for _, k in got}) == len(got) and all(k is not None for _, k in got)
    first = {}
    for i, (k, _) in enumerate(rows):
        if k is not None and k not in first:
            first[k] = i
    assert sorted(got) == sorted((i, k) for k, i in first.items())
