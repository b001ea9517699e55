from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def computed_once(c) -> Column:
    """``c`` as the only element of an exploded array.

    A filter on a plain computed column is moved below it, where everything
    the column is made of is computed a second time. A filter on an exploded
    one stays above.
    """
    return F.explode(F.array(as_col(c)))
