"""Text measures."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_length(text) -> Column:
    """Length in Unicode code points; NULL stays NULL."""
    return F.length(F.col(text) if isinstance(text, str) else text)


def round_half_up(x) -> Column:
    """Round a double to an INT, halves away from zero (2.5 -> 3)."""
    return F.round(F.col(x) if isinstance(x, str) else x, 0).cast("int")
