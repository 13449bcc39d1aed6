"""Stateful per-partition transforms that process rows in order with bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_PER_BATCH = 256


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]],
    schema_ddl: str,
) -> DataFrame:
    """Map each partition's Arrow batches to a stream of tuples matching ``schema_ddl``."""
    schema = StructType.fromDDL(schema_ddl)
    row_type = pa.struct(to_arrow_schema(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for output_rows in batched(transform(batches), ROWS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, row_type))

    return df.mapInArrow(process_partition, schema)


def map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema_ddl: str,
) -> DataFrame:
    """Map each partition's rows, passed as tuples, to a stream of tuples matching ``schema_ddl``."""
    return map_batches(df, lambda batches: transform(_iter_tuples(batches)), schema_ddl)


def _iter_tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for offset in range(0, len(batch), ROWS_PER_BATCH):
            columns = batch.slice(offset, ROWS_PER_BATCH).columns
            yield from zip(*[values.to_pylist() for values in columns], strict=True)
