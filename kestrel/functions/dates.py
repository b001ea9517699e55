"""Date column functions for year-less day-month text such as "09-Mar"."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kestrel.functions.util import as_col

#: Three-letter English month abbreviations, January to December.
MONTH_ABBREVIATIONS = "JanFebMarAprMayJunJulAugSepOctNovDec"


def month_label(c) -> Column:
    """The three characters from position 4 of "dd-Mon" text."""
    return F.substring(as_col(c), 4, 3)


def parse_day_month(c, year: int = 2000) -> Column:
    """Parse "dd-Mon" text as a date in ``year``.

    The default year is a leap year, so "29-Feb" is valid; text that is not a
    real day ("31-Feb") or not in the pattern gives null instead of failing.
    """
    return F.try_to_date(F.concat(as_col(c), F.lit(f"-{year:04d}")), "dd-MMM-yyyy")


def day_month_text(c) -> Column:
    """A date as "dd-Mon" text: two-digit day, a dash and the English month
    abbreviation."""
    d = as_col(c)
    return F.concat(F.lpad(F.dayofmonth(d).cast("string"), 2, "0"), F.lit("-"),
                    F.substring(F.lit(MONTH_ABBREVIATIONS), F.month(d) * 3 - 2, F.lit(3)))
