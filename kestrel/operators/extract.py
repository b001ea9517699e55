"""Extraction of typed rows from landed documents: API responses with nested
user profiles, connector envelopes around change events, and HTML tables.

JSON work uses native expressions (``from_json`` and the variant functions),
which tell an absent field from a JSON null. Only the HTML table parser runs
Python, batch-wise through Arrow (``mapInArrow``), because HTML cannot be
parsed with built-in expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.records import format_address, is_json, is_json_object, json_keys, record_id, utf8_text
from kestrel.functions.util import computed_once
from kestrel.operators import html_tables
from kestrel.operators.html_tables import parse_first_table, parse_grid

# -- user API responses ------------------------------------------------------

#: The parts of a profile that the user jobs read. Leaf values are text (a JSON
#: number read into text keeps its digits); maps tell an absent field from a null.
PROFILE_SCHEMA = """
gender string, email string, phone string, name map<string, string>, location map<string, string>,
login map<string, string>, dob map<string, string>, registered map<string, string>, picture map<string, string>
"""

#: Fields that a profile must have to become a user message, by the object that
#: holds them; a JSON null passes.
PROFILE_FIELDS = {
    "name": ("first", "last"), "location": ("street", "city", "state", "country", "postcode"),
    "street": ("number", "name"), "login": ("username",), "dob": ("date",), "registered": ("date",),
    "picture": ("medium",),
}

#: Fields of a flat user message, in order.
USER_MESSAGE_FIELDS = ("first_name", "last_name", "gender", "address", "post_code", "email", "username",
                       "dob", "registered_date", "phone", "picture")

#: Fields a stored user row carries (the message without dob), in order.
STORED_USER_FIELDS = ("id", "first_name", "last_name", "gender", "address", "post_code", "email",
                      "username", "registered_date", "phone", "picture")


def _holds_object(text: Column, name: str, path: str, opening: str = "") -> Column:
    """Whether the value at ``path`` can be an object. Text in its place may hold
    JSON of its own, which must not be taken for the value. Only records where
    the name is followed by text are parsed for it."""
    quoted = text.rlike(rf'"{name}"\s*:\s*{opening}"')
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(text), path, "variant"))
    return ~quoted | F.coalesce(F.startswith(kind, F.lit("OBJECT")), F.lit(False))


def unwrap_api_response(responses: DataFrame) -> DataFrame:
    """The first profile of every response.

    Adds to ``topic``, ``partition`` and ``offset``: ``text``; ``usable``,
    whether the text is a JSON object with a non-empty ``results`` array;
    ``complete``, whether the first element has every field a user message
    reads; and ``profile``, that element's fields. Later elements are ignored,
    whatever they hold. A first element that is no object has no fields, even
    if it is text that holds JSON. Each text is parsed once.
    """
    record = ["topic", "partition", "offset", "text"]
    rows = responses.select("topic", "partition", "offset", utf8_text("value").alias("text"))
    rows = rows.select(*record, F.when(is_json_object("text"), F.from_json("text", "results array<string>")["results"])
                       .alias("_results"))
    rows = rows.select(*record, F.coalesce(F.size("_results") > 0, F.lit(False)).alias("usable"),
                       F.when(_holds_object(F.col("text"), "results", "$.results[0]", r"\[\s*"),
                              F.get("_results", F.lit(0))).alias("_first"))
    rows = rows.select(*record, "usable", "_first", json_keys("_first").alias("_keys"),
                       F.from_json("_first", PROFILE_SCHEMA).alias("_p"))
    street = F.when(_holds_object(F.col("_first"), "street", "$.location.street"), F.col("_p.location")["street"])
    rows = rows.select(*record, "usable", "_keys", "_p", F.from_json(street, "map<string, string>").alias("_street"))
    complete = F.array_size(F.array_intersect("_keys", F.array(*map(F.lit, ("gender", "email", "phone"))))) == 3
    for part, names in PROFILE_FIELDS.items():
        for name in names:
            complete = complete & F.map_contains_key(F.col("_street" if part == "street" else f"_p.{part}"), name)
    location = F.struct(F.col("_street").alias("street"),
                        *[F.col("_p.location")[name].alias(name) for name in PROFILE_FIELDS["location"][1:]])
    return rows.select(*record, "usable", F.coalesce(complete, F.lit(False)).alias("complete"),
                       F.col("_p").withField("location", location).alias("profile"))


def flatten_profile(p: Column) -> list[Column]:
    """The flat message fields of one profile struct."""
    return [
        p["gender"].alias("gender"), p["name"]["first"].alias("first_name"),
        p["name"]["last"].alias("last_name"), format_address(p["location"]).alias("address"),
        p["location"]["postcode"].alias("post_code"), p["email"].alias("email"),
        p["login"]["username"].alias("username"), p["dob"]["date"].alias("dob"),
        p["registered"]["date"].alias("registered_date"), p["phone"].alias("phone"),
        p["picture"]["medium"].alias("picture"),
    ]


def user_message_problem(text: Column, keys: Column) -> Column:
    """Why a flat user message cannot be stored, or null: ``malformed`` (not a
    JSON object), ``missing_field`` (a stored field is absent) or ``null_id``.
    ``keys`` is ``json_object_keys`` of the text, computed once per row."""
    missing = F.lit(False)
    for name in STORED_USER_FIELDS:
        missing = missing | ~F.array_contains(keys, F.lit(name))
    id_value = F.get_json_object(text, "$.id")
    return (F.when(keys.isNull(), F.lit("malformed"))
            .when(missing, F.lit("missing_field"))
            .when(id_value.isNull(), F.lit("null_id")))


def user_message_schema() -> str:
    """DDL of a stored user message: every field as text."""
    return ", ".join(f"{f} string" for f in STORED_USER_FIELDS)


def classify_responses(responses: DataFrame, keep: Sequence[str] = ("offset",)) -> DataFrame:
    """Every response once: its text, the reason it cannot become a user
    message (or null) and, for usable ones, the flat message fields and id."""
    error = (F.when(~F.col("usable"), F.lit("malformed"))
             .when(~F.col("complete"), F.lit("missing_field")))
    return unwrap_api_response(responses).select(
        *keep, "text", computed_once(error).alias("error"), record_id("topic", "partition", "offset").alias("id"),
        *flatten_profile(F.col("profile")))


# -- connector envelopes -------------------------------------------------------

#: A change event as carried in an envelope's payload (fields the jobs read).
CHANGE_EVENT_SCHEMA = """
id bigint, type string, namespace int, title string, comment string, timestamp bigint,
user string, bot boolean, minor boolean, patrolled boolean,
length struct<new bigint>, revision struct<new bigint>, wiki string, server_name string
"""


def classify_events(records: DataFrame, enveloped: bool = True, col: str = "value",
                    keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Every change record once: its ``text``, the ``event`` JSON it carries and
    why it cannot be decoded.

    The event is the payload text of a ``{schema, payload}`` envelope, or the
    value itself with ``enveloped=False``. ``error`` is null, ``not_json``,
    ``no_envelope`` (JSON without a text payload) or ``bad_payload`` (the event
    is not a JSON object).
    """
    rows = records.select(*keep, utf8_text(col).alias("text"))
    if enveloped:
        rows = rows.select("*", is_json("text").alias("_json"),
                           F.from_json("text", "payload variant")["payload"].alias("_payload"))
        is_text = F.schema_of_variant("_payload") == "STRING"
        rows = rows.select(*keep, "text", "_json",
                           F.when(F.col("_json") & is_text, F.try_variant_get("_payload", "$", "string")).alias("event"))
    else:
        rows = rows.select("*", is_json("text").alias("_json"), F.col("text").alias("event"))
    error = (F.when(~F.col("_json"), F.lit("not_json"))
             .when(F.col("event").isNull(), F.lit("no_envelope"))
             .when(~is_json_object("event"), F.lit("bad_payload")))
    return rows.select(*keep, "text", "event", computed_once(error).alias("error"))


def unwrap_envelope(df: DataFrame, payload_schema: str, enveloped: bool = True, col: str = "value",
                    keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Decode ``{schema, payload}`` envelopes whose payload is itself JSON
    text (or bare JSON values with ``enveloped=False``) into a struct column
    ``event``; records that do not decode give no row."""
    rows = classify_events(df, enveloped, col, keep).filter("error is null")
    return rows.select(*keep, F.from_json("event", payload_schema).alias("event"), F.col("event").alias("event_text"))


def route_malformed(df: DataFrame, schema: str, required: Sequence[str] = (), col: str = "value",
                    keep: Sequence[str] = ("partition", "offset")) -> tuple[DataFrame, DataFrame]:
    """Split JSON records into decoded rows and dead letters.

    A record is a dead letter with ``error`` = ``malformed`` when its value is
    not a JSON object, or ``missing_field`` when a ``required`` top-level
    field is absent; the others are decoded with ``schema`` into ``data``.
    Writing both sides (for example in ``foreachBatch``) lets a stream carry
    on past bad records without losing them.
    """
    rows = df.select(*keep, utf8_text(col).alias("_text"))
    rows = rows.withColumn("_keys", json_keys("_text"))
    missing = F.lit(False)
    for name in required:
        missing = missing | ~F.array_contains("_keys", F.lit(name))
    error = F.when(F.col("_keys").isNull(), F.lit("malformed")).when(missing, F.lit("missing_field"))
    checked = rows.select("*", computed_once(error).alias("error"))
    good = (checked.filter(F.col("error").isNull())
            .select(*keep, F.from_json("_text", schema).alias("data")))
    bad = checked.filter(F.col("error").isNotNull()).select(*keep, F.col("_text").alias(col), "error")
    return good, bad


def decode_change_events(records: DataFrame, enveloped: bool = True) -> DataFrame:
    """Typed change-event columns for every record that decodes."""
    rows = unwrap_envelope(records, CHANGE_EVENT_SCHEMA, enveloped).select(
        "partition", "offset", F.col("event_text").alias("event"), F.col("event").alias("e"))
    return rows.select(
        "partition", "offset", "event",
        F.col("e.id").alias("event_id"), F.col("e.type").alias("type"), F.col("e.namespace").alias("namespace"),
        F.col("e.title").alias("title"), F.col("e.user").alias("user"), F.col("e.bot").alias("bot"),
        F.col("e.minor").alias("minor"), F.col("e.patrolled").alias("patrolled"),
        F.col("e.length.new").alias("length_new"), F.col("e.revision.new").alias("revision_new"),
        F.col("e.wiki").alias("wiki"), F.col("e.server_name").alias("server_name"),
        F.col("e.timestamp").alias("event_ts"), F.col("e.comment").alias("comment"))


# -- HTML tables -------------------------------------------------------------


HTML_ROW_SCHEMA = "page_id bigint, row_no int, headers array<string>, cells array<string>"


def extract_html_table(pages: DataFrame, css_class: str = "wikitable sortable",
                       id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``page_id, row_no, headers, cells`` for the rows of the first table
    whose class equals ``css_class`` on each page; pages without one give no
    rows. Cell text has tags removed, entities decoded and surrounding white
    space stripped; footnote marks stay.

    Pages are parsed where they are stored, in Arrow batches, and only the
    two needed columns are read. The parser module is shipped with the task
    (pickled by value), so executors need only the standard library.
    """
    def rows_of(html: str) -> tuple[list[str], list[list[str]]] | None:
        return parse_first_table(html, css_class)

    return _table_rows(pages, rows_of, id_col, html_col)


def extract_spanned_table(pages: DataFrame, css_class: str = "wikitable sortable",
                          id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``page_id, row_no, headers, cells`` as ``extract_html_table``, but as full
    rectangular rows: a cell that spans rows or columns stands at every place it
    covers, so all rows of a page are as wide as its header row. Places without
    a cell are null."""
    def rows_of(html: str) -> tuple[list[str], list[list[str]]] | None:
        grid = parse_grid(html, css_class)
        return (grid[0], grid[1:]) if grid else None

    return _table_rows(pages, rows_of, id_col, html_col)


def _table_rows(pages: DataFrame, rows_of: Callable, id_col: str, html_col: str) -> DataFrame:
    """The rows that ``rows_of`` finds in each page, numbered from 1."""
    cloudpickle.register_pickle_by_value(html_tables)
    arrow_schema = pa.schema([("page_id", pa.int64()), ("row_no", pa.int32()),
                              ("headers", pa.list_(pa.string())), ("cells", pa.list_(pa.string()))])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, docs = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            out = {"page_id": [], "row_no": [], "headers": [], "cells": []}
            for page_id, html in zip(ids, docs):
                found = rows_of(html or "")
                if found is None:
                    continue
                headers, rows = found
                for i, cells in enumerate(rows, start=1):
                    out["page_id"].append(page_id)
                    out["row_no"].append(i)
                    out["headers"].append(headers)
                    out["cells"].append(cells)
            yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)

    return pages.select(F.col(id_col).cast("bigint"), F.col(html_col)).mapInArrow(parse, HTML_ROW_SCHEMA)


def ragged_rows(table_rows: DataFrame) -> DataFrame:
    """Rows whose cell count differs from the header count."""
    return (table_rows.select("page_id", "row_no", F.size("cells").alias("n_cells"),
                              F.size("headers").alias("n_headers"))
            .filter(F.col("n_cells") != F.col("n_headers")))


def cells_by_header(table_rows: DataFrame, headers: Sequence[str]) -> DataFrame:
    """One text column per header name, the i-th cell under the i-th header."""
    return table_rows.select("page_id", "row_no",
                             *[F.get("cells", i).alias(h) for i, h in enumerate(headers)])
