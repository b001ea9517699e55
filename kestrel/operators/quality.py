"""Data-quality operators: missing-value markers, numeric validation, key
constraints and routing of rejected rows.

Validation never throws on bad input: every check is a column expression
(``try_cast``, regular expressions), each row is checked alone, and rejected
rows come out beside the accepted ones with a reason, so no row is lost
unreported and one bad cell cannot fail a whole load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.util import as_col

#: A plain decimal number: optional sign, digits, optional fraction, optional
#: exponent, nothing else (no thousands separators, no surrounding spaces).
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def replace_sentinel(df: DataFrame, cols: Sequence[str], sentinel: str = "..", value: str | None = "0") -> DataFrame:
    """Replace whole cells equal to the missing-value marker (``value=None``
    turns them into null instead)."""
    return df.withColumns({c: F.when(F.col(c) == sentinel, F.lit(value)).otherwise(F.col(c)) for c in cols})


def is_decimal_text(c) -> Column:
    """True when the text is a plain decimal number (see ``DECIMAL_TEXT``)."""
    return as_col(c).rlike(DECIMAL_TEXT)


def clean_number(c, sentinel: str = "..", default: str | None = "0", to: str = "decimal(38,6)") -> tuple[Column, Column]:
    """A text cell as a number and whether the cell is bad.

    The missing marker becomes ``default`` (before conversion); null and empty
    cells become null; anything else must be a plain decimal number, rounded
    half-up to the target scale. A cell that is neither is bad.
    """
    cell = as_col(c)
    text = F.when(cell == sentinel, F.lit(default)).when(cell == "", F.lit(None)).otherwise(cell)
    value = text.try_cast(to)
    checked = cell.isNull() | (cell == "") | (cell == sentinel)
    bad = F.coalesce(~checked & (~is_decimal_text(cell) | value.isNull()), F.lit(False))
    return F.when(~bad, value), bad


def all_null(cols: Sequence[str]) -> Column:
    """True when every one of ``cols`` is null (a blank row)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNull()
    return cond


def enforce_key(df: DataFrame, key: str, order: Sequence[str], existing: DataFrame | None = None,
                reason_col: str = "reject_reason") -> tuple[DataFrame, DataFrame]:
    """Primary-key check for an append: a row with a null key, or a key that
    an earlier row (in ``order``, then the remaining columns) or the target
    (``existing`` keys) already holds, is rejected alone; the first valid row
    per key is accepted.

    The first row per key is a ``min_by`` aggregate, combined inside each
    task before the shuffle, so a key holding a large share of the rows is
    never gathered in one place; the other rows are found with ``exceptAll``,
    itself an aggregate.
    """
    cols = df.columns
    rank = [c for c in order] + [c for c in cols if c not in order]
    keyed = df.filter(F.col(key).isNotNull())
    first = (keyed.groupBy(key).agg(F.min_by(F.struct(*cols), F.struct(*rank)).alias("_row"))
             .select("_row.*"))
    null_keys = df.filter(F.col(key).isNull()).withColumn(reason_col, F.lit("null_key"))
    repeated = keyed.exceptAll(first).withColumn(reason_col, F.lit("repeated_key"))
    rejected = null_keys.unionByName(repeated)
    if existing is not None:
        held = existing.select(key).distinct()
        rejected = rejected.unionByName(
            first.join(held, key, "left_semi").withColumn(reason_col, F.lit("key_exists")).select(*cols, reason_col))
        first = first.join(held, key, "left_anti").select(*cols)
    return first, rejected


def enforce_constraints(df: DataFrame, numeric: Sequence[str], key: str | None = None,
                        not_null: Sequence[str] = (), order: Sequence[str] = (),
                        to: str = "decimal(38,6)", reason_col: str = "reject_reason") -> tuple[DataFrame, DataFrame]:
    """Validate rows before a load: numeric text columns must convert, the
    ``not_null`` columns must be present and, with a ``key``, the first valid
    row per key in ``order`` wins. Returns accepted rows (numbers converted)
    and rejected rows (as given, with a reason)."""
    bad_number = F.lit(False)
    converted = {}
    for c in numeric:
        value, bad = clean_number(c, to=to)
        converted[c] = value
        bad_number = bad_number | bad
    missing = F.lit(False)
    for c in not_null:
        missing = missing | F.col(c).isNull()
    checked = df.withColumn(reason_col, F.when(bad_number, F.lit("bad_number")).when(missing, F.lit("null_value")))
    rejected = checked.filter(F.col(reason_col).isNotNull())
    valid = checked.filter(F.col(reason_col).isNull()).drop(reason_col)
    if key is None:
        return valid.withColumns(converted), rejected
    accepted, key_rejects = enforce_key(valid, key, order or [key], reason_col=reason_col)
    return accepted.withColumns(converted), rejected.unionByName(key_rejects)


def plain_number(text: Column, to: str) -> Column:
    """A number as tables print it: thousands commas and one final "%" are
    dropped. Whole types take no fraction; other text, and values beyond the
    type, give null."""
    digits = F.regexp_replace(F.regexp_replace(text, ",", ""), r"%\z", "")
    fraction = r"(\.[0-9]+)?" if to in ("float", "double") else ""
    value = F.when(digits.rlike(r"^[+-]?[0-9]+" + fraction + r"\z"), digits).try_cast(to)
    return F.when(F.abs(value.cast("double")) < float("inf"), value)
