"""JSON, byte and identifier column functions for record frames.

A record frame carries ``key`` and ``value`` as bytes, the way a broker source
delivers them. These functions decode and encode them with native
expressions, so they run inside code generation on batch and streaming frames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kestrel.functions.util import as_col


def utf8_text(c) -> Column:
    """Bytes to text; an invalid byte sequence becomes U+FFFD, null stays null."""
    return F.make_valid_utf8(as_col(c).cast("string"))


#: Closes the array around a text that is checked for being JSON.
_END = "end of text"


def is_json(text) -> Column:
    """True when the text is one JSON value and nothing else; null gives false.

    The parser stops at the end of a value, so the text is read as an element
    of an array: only if it is whole does the element after it come second.
    """
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    inside = F.from_json(F.concat(F.lit("["), as_col(text), F.lit(f',"{_END}"]')), "array<string>", options)
    return F.coalesce(F.get(inside, F.lit(1)) == _END, F.lit(False))


def is_json_object(text) -> Column:
    """True when the text parses as one JSON object and nothing else (not an
    array, scalar, broken JSON or an object with text after it); null text
    gives false."""
    return json_keys(text).isNotNull()


def json_keys(text) -> Column:
    """The top-level field names of a text that is one JSON object, else null."""
    return F.when(is_json(text), F.json_object_keys(as_col(text)))


def json_has_field(text, field: str) -> Column:
    """True when the top level of a JSON object holds ``field`` (even as null)."""
    return F.coalesce(F.array_contains(json_keys(text), F.lit(field)), F.lit(False))


def decode_json(c, schema: StructType | str) -> Column:
    """Bytes or text to a struct; unknown fields are dropped, absent ones
    are null and a number read into a text field keeps its digits."""
    return F.from_json(as_col(c).cast("string"), schema)


def encode_json(*cols, as_bytes: bool = True) -> Column:
    """A record as JSON with null fields written out as null, as UTF-8 bytes
    (or text with ``as_bytes=False``)."""
    text = F.to_json(F.struct(*[as_col(c) for c in cols]), {"ignoreNullFields": "false"})
    return F.encode(text, "UTF-8") if as_bytes else text


def record_id(*stable_from) -> Column:
    """A UUID-shaped id.

    With columns given it is derived from them (an MD5 digest laid out
    8-4-4-4-12), so re-running a job or re-sending a record gives the same id
    and retries are idempotent; without columns it is random per row.
    """
    if not stable_from:
        return F.expr("uuid()")
    # A null leaves a mark of its own, so it does not shift the values after it.
    h = F.md5(F.concat_ws("\u0001", *[F.coalesce(as_col(c).cast("string"), F.lit("\u0002")) for c in stable_from]))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def format_address(location) -> Column:
    """"number street, city, state, country" from a location struct; null when
    any part is missing."""
    loc = as_col(location)
    return F.concat(loc["street"]["number"].cast("string"), F.lit(" "), loc["street"]["name"],
                    F.lit(", "), loc["city"], F.lit(", "), loc["state"], F.lit(", "), loc["country"])


def head_and_tail_size(arr) -> tuple[Column, Column]:
    """First element of an array, and its length minus one."""
    a = as_col(arr)
    return F.get(a, 0), F.size(a) - 1
