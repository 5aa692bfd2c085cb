"""Object-key helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def file_name(key) -> Column:
    """Text after the last '/' of a key (the whole key if it has none)."""
    return F.substring_index(F.col(key) if isinstance(key, str) else key, "/", -1)


def file_stem(key) -> Column:
    """File name without its final extension."""
    name = file_name(key)
    return F.when(F.instr(name, ".") > 0,
                  F.regexp_extract(name, r"^(.*)\.[^.]*$", 1)).otherwise(name)
