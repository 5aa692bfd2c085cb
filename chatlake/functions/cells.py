"""Rendering report cells as text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def stringify(c) -> Column:
    """A cell as text, with the empty string for a missing value."""
    return F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(""))
