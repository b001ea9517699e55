"""Typed company rows, vertex influence and wealth values by year on small,
made-up rows."""

from __future__ import annotations

import pytest

from kestrel.operators import graph as G
from kestrel.plans import pages, wealth

HEADERS = ["Name", "Rank", "Employees", "Revenue growth", "Name"]


def test_company_cells_are_found_by_header_and_typed(spark):
    rows = [(1, 1, HEADERS, ["Acme[1] ", "3[12]", "1,234", "12.7%", "other"]),
            (1, 2, HEADERS, ["B [x]", "3.5", "99999999999999999999", "-4", ""]),
            (1, 3, HEADERS, ["short", "1"]),
            (2, 1, ["Industry"], [""])]
    df = spark.createDataFrame(rows, "page_id bigint, row_no int, headers array<string>, cells array<string>")
    got = {(r.page_id, r.row_no): tuple(r)[2:] for r in pages.company_figures_of(df).collect()}
    assert got == {(1, 1): (3, "Acme", None, None, 12.7, 1234, None),
                   (1, 2): (None, "B [x]", None, None, -4.0, None, None),
                   (2, 1): (None, None, "", None, None, None, None)}


def test_influence_solves_its_equation(spark):
    edges = [(1, 2), (1, 2), (1, 3), (2, 1), (3, 3), (4, None), (5, 1), (5, 6)]
    got = {r.id: r.influence for r in G.influence(spark.createDataFrame(edges, "src bigint, dst bigint")).collect()}
    listed = [(a, b) for a, b in edges if b is not None]
    leaving = {v: sum(a == v for a, _ in listed) for v in got}
    stuck = sum(x for v, x in got.items() if not leaving[v])
    assert set(got) == {1, 2, 3, 4, 5, 6} and sum(got.values()) == pytest.approx(1)
    for v, x in got.items():
        given = sum(got[a] / leaving[a] for a, b in listed if b == v)
        assert x == pytest.approx(0.15 / 6 + 0.85 * (given + stuck / 6), abs=1e-8)


def test_influence_settles_in_few_rounds(spark, monkeypatch):
    # Influence swings between two groups that only list each other, so passing it on settles slowly.
    edges = [(a, 100 + b) for a in range(2) for b in range(5 - a)] + [(100 + b, a) for b in range(5) for a in range(2)]
    written, checkpoint = [], G._checkpoint
    monkeypatch.setattr(G, "_checkpoint", lambda df: written.append(df) or checkpoint(df))
    found = G.influence(spark.createDataFrame(edges, "src bigint, dst bigint")).collect()
    assert sum(row["influence"] for row in found) == pytest.approx(1) and len(written) < 30


def test_influence_of_nothing(spark):
    assert G.influence(spark.createDataFrame([], "src bigint, dst bigint")).count() == 0


def test_wealth_by_year_keeps_every_accepted_row(spark, tmp_path):
    cells = ["1.5", "..", "", None, "2"]
    figures = spark.createDataFrame(
        [("A", "AAA", "income", "i", *cells), ("A", "AAA", "income", "i", *cells), ("B", "BBB", "income", "i", *cells),
         ("A", "AAA", "income", "i", "x", "1", "1", "1", "1")],
        ", ".join(f"`{h}` string" for h in wealth.FIGURE_HEADERS))
    countries = spark.createDataFrame([("AAA", "A-land", None), ("AAA", "Z-land", "euro"), (None, "N", "n")],
                                      "Code string, `Short Name` string, `Currency Unit` string")
    rows = wealth.wealth_by_year(figures, countries, f"{tmp_path}/rejects").collect()
    assert len(rows) == 15
    of_a = sorted((r.year, r.value is None or float(r.value), r.short_name) for r in rows if r.country_code == "AAA")
    assert of_a[::2] == [(1995, 1.5, "A-land"), (2000, 0.0, "A-land"), (2005, True, "A-land"), (2010, True, "A-land"),
                         (2015, 2.0, "A-land")]
    assert {r.short_name for r in rows if r.country_code == "BBB"} == {None}
    assert spark.read.parquet(f"{tmp_path}/rejects").count() == 1


def test_csv_export_keeps_pages_with_any_header(spark, tmp_path):
    rows = [(1, 1, ["Rank", "Name"], ["1", "a, b"]), (1, 2, ["Rank", "Name"], ["2"]),
            (2, 1, ["name", "Name", ""], ["x", "y", "z"]), (3, 1, ["Name", "Rank"], ["", "3"])]
    df = spark.createDataFrame(rows, "page_id bigint, row_no int, headers array<string>, cells array<string>")
    back = pages.tables_to_csv(df, f"{tmp_path}/out")
    assert back.columns == ["page_id", "row_no", "Name", "Rank", "Name (2)", "column"]
    assert {tuple(r) for r in back.collect()} == {(1, 1, "a, b", "1", None, None), (2, 1, "x", None, "y", "z"),
                                                  (3, 1, "", "3", None, None)}
    assert [r.cells for r in spark.read.parquet(f"{tmp_path}/out/ragged").collect()] == [["2"]]
