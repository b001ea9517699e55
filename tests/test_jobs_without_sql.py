"""Jobs whose result no SQL statement states, checked against brute force,
exact round trips or the SQL of the jobs they are built from."""

from __future__ import annotations

import html
import json
import random
from collections import defaultdict, deque

from oracle import duck, rows_of_duck, rows_of_spark
from kestrel.operators import graph as G
from kestrel.operators.extract import extract_html_table
from kestrel.plans import people, users, wealth
from kestrel.plans.users import FLATTEN_USER_PROFILES_SQL


def _search(pairs, source, target, depth):
    adj = defaultdict(list)
    for s, d in pairs:
        adj[s].append(d)
    if source == target:
        return 0, 0
    dist = {source: 0}
    queue = deque([source])
    while queue:
        v = queue.popleft()
        for w in adj[v]:
            if w not in dist:
                dist[w] = dist[v] + 1
                queue.append(w)
    d = dist.get(target)
    if d is None or d > depth:
        return None, 0
    return d, sum(1 for s, t in pairs if t == target and dist.get(s) == d - 1)


def test_degrees_of_separation_equals_plain_search(spark):
    rng = random.Random(4)
    for trial in range(3):
        pairs = [(rng.randrange(40), rng.randrange(40)) for _ in range(90)]
        pairs += pairs[:10]  # repeated edges count as hits
        edges = spark.createDataFrame(pairs, "src bigint, dst bigint")
        for target in (5, 17, 39):
            got = G.breadth_first(edges, 0, 4, target=target)
            assert (got.distance, got.hits) == _search(pairs, 0, target, 4)


def _cell(text):
    """A cell with the text escaped, wrapped in a tag and padded with white space."""
    return f"<td> \n<b>{html.escape(text)}</b>\n</td>"


def test_html_extraction_round_trip(spark):
    rng = random.Random(9)
    words = ["R&D", "Ünïcode", "a < b", "x y", '"quoted"', "plain", "[3]", "Co."]
    pages, expected = [], {}
    for page_id in range(12):
        headers = [f"H{i}" for i in range(rng.randrange(1, 5))]
        rows = [[rng.choice(words) for _ in headers] for _ in range(rng.randrange(0, 6))]
        body = "".join("<tr>" + "".join(_cell(t) for t in r) + "</tr>" for r in rows)
        head = "<tr>" + "".join(f"<th>{h}</th>" for h in headers) + "</tr>"
        cls = "wikitable sortable" if page_id % 4 else "wikitable sortable x"
        pages.append((page_id, f'<p>intro</p><table class="{cls}">{head}{body}</table>'))
        if page_id % 4:
            expected.update({(page_id, i + 1): [t.strip() for t in r] for i, r in enumerate(rows)})
    df = spark.createDataFrame(pages, "page_id bigint, html string")
    got = {(r.page_id, r.row_no): r.cells for r in extract_html_table(df).collect()}
    assert got == expected


def test_wealth_model_counts_equal_the_table_sql(spark, sf_mid):
    counts = {r.target_table: (r.rows_loaded, r.rows_rejected) for r in wealth.load_wealth_model(spark, sf_mid).collect()}
    con = duck(sf_mid)

    def n(sql):
        return sum(rows_of_duck(con, sql).values())
    assert counts["figures"] == (n(wealth.LOAD_WEALTH_FIGURES_SQL), n(wealth.WEALTH_FIGURE_REJECTS_SQL))
    assert counts["series"] == (n(wealth.LOAD_WEALTH_SERIES_SQL), 0)
    assert counts["countries"][0] == n(wealth.LOAD_WEALTH_COUNTRIES_SQL)


def test_people_records_round_trip(spark, sf_mid):
    published = people.publish_people_records(spark, sf_mid).collect()
    back = [json.loads(r.value) for r in published]
    assert all(str(v["id"]) == r.key for v, r in zip(back, published))
    assert all(set(v) == {"id", "name", "age", "friends"} for v in back)
    decoded = sorted((v["id"], v["name"], v["age"], v["friends"]) for v in back)
    original = sorted(tuple(r) for r in spark.read.parquet(f"{sf_mid}/people.parquet").collect())
    assert decoded == original


def test_user_messages_equal_complete_profiles(spark, sf_mid):
    got = users.user_records_from_api(spark, sf_mid)
    ids = [r.id for r in got.collect()]
    assert len(ids) == len(set(ids))
    again = {r.source_offset: r.id for r in users.user_records_from_api(spark, sf_mid).collect()}
    assert {r.source_offset: r.id for r in got.collect()} == again
    flat = rows_of_duck(duck(sf_mid), FLATTEN_USER_PROFILES_SQL)
    dead = {r.offset for r in users.api_dead_letters(spark, sf_mid).collect()}
    want = {k: v for k, v in flat.items() if k[0] not in dead}
    fields = ["source_offset", "gender", "first_name", "last_name", "address", "post_code", "email", "username",
              "dob", "registered_date", "phone", "picture"]
    assert rows_of_spark(got.select(*fields)) == want
