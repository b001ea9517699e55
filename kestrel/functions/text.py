"""String column functions: tokenizers, character filters and splits.

All are native Spark expressions (regular expressions run in the JVM inside
whole-stage code generation), so they work the same on batch and streaming
frames and never leave the executor's JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from kestrel.functions.util import as_col

#: Runs of Unicode white space (spaces, tabs, line breaks, no-break spaces).
WHITESPACE_RUN = r"(?U)\s+"
#: Runs of characters that are not Unicode letters, Unicode digits or "_".
UNICODE_NON_WORD_RUN = r"[^\p{L}\p{N}_]+"
#: Runs of characters that are not ASCII letters, ASCII digits or "_".
ASCII_NON_WORD_RUN = r"[^A-Za-z0-9_]+"
#: One character outside 7-bit ASCII.
NON_ASCII_CHAR = r"[^\x00-\x7F]"
#: Runs of characters other than ASCII letters, ASCII digits and commas.
NON_FIELD_RUN = r"[^A-Za-z0-9,]+"


def split_whitespace(c) -> Column:
    """Split at runs of white space; case and punctuation are kept and empty
    tokens (from leading or trailing space) are dropped."""
    return F.array_remove(F.split(as_col(c), WHITESPACE_RUN), "")


def split_words(c, keep_empty: bool = False) -> Column:
    """Lower-case, then split at runs of non-word characters, where letters
    and digits of every script are word characters."""
    tokens = F.split(F.lower(as_col(c)), UNICODE_NON_WORD_RUN)
    return tokens if keep_empty else F.array_remove(tokens, "")


def split_words_ascii(c, keep_empty: bool = False) -> Column:
    """Split at runs of characters outside ``[A-Za-z0-9_]``, then lower-case.

    Every non-ASCII letter separates, so "été" gives "t". With
    ``keep_empty`` a leading or trailing separator leaves an empty token and an
    empty string gives one empty token.
    """
    tokens = F.transform(F.split(as_col(c), ASCII_NON_WORD_RUN), lambda t: F.lower(t))
    return tokens if keep_empty else F.array_remove(tokens, "")


def strip_non_ascii(c) -> Column:
    """Delete every character outside 7-bit ASCII."""
    return F.regexp_replace(as_col(c), NON_ASCII_CHAR, "")


def normalize_delimiters(c) -> Column:
    """Replace every run of characters other than ASCII letters, digits and
    commas by one comma; existing commas stay."""
    return F.regexp_replace(as_col(c), NON_FIELD_RUN, ",")


def split_key_value(c, sep: str) -> tuple[Column, Column]:
    """Split at the first ``sep``: the text before it and the text after it
    (which may itself hold ``sep``). Without a separator the value is null."""
    parts = F.split(as_col(c), re.escape(sep), 2)
    return F.get(parts, 0), F.get(parts, 1)


def split_literal(c, sep: str) -> Column:
    """Split at every occurrence of ``sep``, keeping empty fields."""
    return F.split(as_col(c), re.escape(sep), -1)
