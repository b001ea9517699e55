"""Reports over prepared inputs and the HTML table export, on small rows."""

from __future__ import annotations

from decimal import Decimal

from kestrel.operators.extract import extract_html_table
from kestrel.plans import pages, sales
from kestrel.sources.sinks import read_csv_back


def test_monthly_and_running_revenue(spark):
    rows = [(1, Decimal("10.00"), "01-Mar"), (2, Decimal("5.00"), "09-Mar"), (3, Decimal("7.00"), "02-Apr"),
            (4, Decimal("1.00"), "09-Mar"), (5, Decimal("2.00"), "31-Feb"), (6, Decimal("3.00"), None)]
    revenue = spark.createDataFrame(rows, "order_key bigint, revenue decimal(18,2), day_month string")
    totals = {r.month: r.total for r in sales.monthly_revenue(revenue).collect()}
    assert totals == {3: Decimal("16.00"), 4: Decimal("7.00"), None: Decimal("5.00")}
    running = {r.order_key: r.running_total for r in sales.running_revenue(revenue).collect()}
    assert running == {1: Decimal("10.00"), 2: Decimal("16.00"), 4: Decimal("16.00"), 3: Decimal("7.00"),
                       5: Decimal("5.00"), 6: Decimal("5.00")}


def test_customer_spend_is_exact(spark):
    rows = [(1, Decimal("0.10")), (1, Decimal("0.20")), (2, Decimal("1.005")), (1, Decimal("0.10"))]
    purchases = spark.createDataFrame(rows, "customer_id bigint, amount decimal(18,3)")
    got = {r.customer_id: r.amount_spent for r in sales.customer_spend(purchases).collect()}
    assert got == {1: Decimal("0.40"), 2: Decimal("1.01")}


def test_line_cleaning_and_parsing(spark):
    lines = spark.createDataFrame([(0, " Ana|41"), (1, "Bo,7"), (2, "Cy::"), (3, None)], "id bigint, value string")
    assert [r.value for r in sales.clean_mixed_delimiters(lines).orderBy("id").collect()] == [
        ",Ana,41", "Bo,7", "Cy,", None]
    raw = spark.createDataFrame([("1, Ana ,,5",), ("2,Bo,x,7",)], "value string")
    assert [tuple(r) for r in sales.parse_people_lines(raw).collect()] == [(1, " Ana ", None, 5), (2, "Bo", None, 7)]


def test_table_csv_round_trip(spark, scratch_dir):
    html = ('<table class="wikitable sortable"><tr><th>Rank</th><th>Name, Inc.</th></tr>'
            '<tr><td>1</td><td>"Quoted", &amp; Co </td></tr><tr><td>2</td></tr></table>')
    page_rows = spark.createDataFrame([(7, html)], "page_id bigint, html string")
    rows = extract_html_table(page_rows)
    path = f"{scratch_dir}/csv"
    pages.html_table_to_csv(rows, ["Rank", "Name, Inc."], path)
    back = read_csv_back(spark, path, "page_id bigint, row_no int, `Rank` string, `Name, Inc.` string").collect()
    assert [tuple(r) for r in back] == [(7, 1, "1", '"Quoted", & Co')]


def test_typed_split_of_cleaned_lines(spark):
    lines = spark.createDataFrame([(0, "Ana Ruiz|41"), (1, "Bo::x")], "id bigint, value string")
    fields = [("first", "string"), ("last", "string"), ("age", "int")]
    got = [tuple(r) for r in sales.clean_mixed_delimiters(lines, fields=fields).orderBy("id").collect()]
    assert got == [(0, "Ana,Ruiz,41", "Ana", "Ruiz", 41), (1, "Bo,x", "Bo", "x", None)]
