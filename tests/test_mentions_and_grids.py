"""Names in running text and tables with spanning cells, on made-up examples."""

from __future__ import annotations

import pickle
import random
from kestrel.operators.html_tables import parse_grid

CLASS = "wikitable sortable"


def table(body):
    return f'<table><tr><td>other</td></tr></table><table class="{CLASS}">{body}</table><table class="{CLASS}"><tr><td>later'


def test_cells_that_span_rows_and_columns():
    grid = parse_grid(table("<tr><th rowspan=2>A<th colspan='2'>B &amp; C</tr><tr><td>b<td>c"
                            "<tr><td colspan=3> all <sup>[1]</sup></td></tr><tr><td>1</td></tr>"), CLASS)
    assert grid == [["A", "B & C", "B & C"], ["A", "b", "c"], ["all [1]"] * 3, ["1", None, None]]


def test_spans_that_overlap_or_reach_too_far():
    # The second row's wide cell meets the place that the first row's tall cell holds.
    grid = parse_grid(table("<tr><td>a<td rowspan=9>b<td>c<tr><td colspan=3>d<tr><td>e"), CLASS)
    assert grid == [["a", "b", "c"], ["d", "b", "d"], ["e", "b", None]]
    # Spans end with their section; 0 means up to its end.
    grid = parse_grid(table("<thead><tr><th rowspan=5>h<th>i</thead><tbody><tr><td rowspan=0>j<td>k<tr><td>l</tbody>"
                            "<tfoot><tr><td>m</tfoot>"), CLASS)
    assert grid == [["h", "i"], ["j", "k"], ["j", "l"], ["m", None]]
    assert len(parse_grid(table("<tr><td colspan=5000>w"), CLASS)[0]) == 1000
    assert parse_grid(table("<tr><td colspan=x rowspan=-1>a<td colspan=0>b"), CLASS) == [["a", "b"]]


def test_tables_inside_cells_and_pages_without_a_table():
    grid = parse_grid(table("<tr><td>a<table><tr><td>in</td><td>side</td></tr></table></td><td>b</td></tr>"), CLASS)
    assert grid == [["ainside", "b"]]
    assert parse_grid(table(""), CLASS) == [] and parse_grid("<p>none", CLASS) is None
