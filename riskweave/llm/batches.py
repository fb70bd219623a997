"""Run a Python function over the Arrow batches of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def map_batches(df: DataFrame, schema: str | StructType, convert: Callable[[dict[str, list]], dict[str, list]]) -> DataFrame:
    """``df`` with each batch of rows turned into another by ``convert``.

    ``convert`` gets and returns columns as lists by name, so nulls and large
    integers arrive unchanged.  It must not depend on how rows fall into
    batches.
    """

    def each(columns: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        return map(convert, columns)

    return map_partitions(df, schema, each)


def map_partitions(df: DataFrame, schema: str | StructType,
                   convert: Callable[[Iterator[dict[str, list]]], Iterable[dict[str, list]]]) -> DataFrame:
    """As :func:`map_batches`, for functions that carry state through a partition."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in convert(batch.to_pydict() for batch in batches):
            yield pa.RecordBatch.from_pydict(columns, schema=arrow)

    return df.mapInArrow(run, fields)
