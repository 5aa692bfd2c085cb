"""Add columns that numpy computes from a text column, a few megabytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from chatlake.llm import rolling


def add(docs: DataFrame, text: str, added: str, compute: Callable[[pa.Array], list[pa.Array]], limit: int = 1 << 22) -> DataFrame:
    """docs with the columns that compute returns for each run of texts, of at most so many bytes.

    ``added`` is their schema as DDL. A column of docs with one of these names
    gives way, so an operator replaces the text by adding it anew.
    """
    new = T.StructType.fromDDL(added)
    kept = [f for f in docs.schema if f.name not in new.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in rolling.by_size(batch, text, limit):
                yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in kept), *compute(part.column(text))], [*(f.name for f in kept), *new.names])

    return docs.mapInArrow(run, T.StructType([*kept, *new]))
