"""Run per-document Python functions inside Spark tasks, on Arrow batches and with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

# Maximum number of result rows materialized as Python objects at a time.
_ROWS_PER_BATCH = 256


def _row_ranges(num_rows: int) -> Iterator[slice]:
    return (
        slice(start, start + _ROWS_PER_BATCH)
        for start in range(0, num_rows, _ROWS_PER_BATCH)
    )


def split_batch_by_bytes(
    batch: pa.RecordBatch, column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of about ``target_bytes`` of a non-null column, exceeding it by at most one value."""
    lengths = pc.binary_length(batch[column]).to_numpy()
    _, starts = np.unique(
        (np.cumsum(lengths) - lengths) // target_bytes, return_index=True
    )
    return (batch[start:end] for start, end in pairwise([*starts, batch.num_rows]))


def rowwise_udf(func: Callable[..., object], return_type: str) -> Callable[..., Column]:
    """Wrap a row-wise Python function as an Arrow UDF. ``return_type`` is a DDL string."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = (
            (column[row_slice].to_pylist() for column in columns)
            for row_slice in _row_ranges(len(columns[0]))
        )
        results = [pa.array(list(map(func, *values)), arrow_type) for values in chunks]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each filter on its result.
    return arrow_udf(apply, return_type).asNondeterministic()


def map_rows(
    df: DataFrame,
    func: Callable[..., tuple],
    input_cols: Sequence[str],
    output_ddl: str,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to each row's ``input_cols`` and return ``passthrough_cols`` plus the ``output_ddl`` columns.

    The function receives Arrow scalars, so it can read nested columns as arrays without copying them.
    """
    output_schema = DataType.fromDDL(output_ddl)
    schema = StructType(
        [*(df.schema[name] for name in passthrough_cols), *output_schema]
    )
    arrow_type = to_arrow_type(output_schema)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in _row_ranges(batch.num_rows):
                results = pa.array(
                    list(map(func, *(batch[name][row_slice] for name in input_cols))),
                    arrow_type,
                )
                yield pa.record_batch(
                    [
                        *(batch[name][row_slice] for name in passthrough_cols),
                        *results.flatten(),
                    ],
                    schema.names,
                )

    return df.select(*dict.fromkeys([*passthrough_cols, *input_cols])).mapInArrow(
        apply, schema
    )


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], output_ddl: str
) -> DataFrame:
    """Apply a generator to each partition. It receives rows as Python tuples and yields rows matching ``output_ddl``."""
    arrow_type = to_arrow_type(DataType.fromDDL(output_ddl))

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in _row_ranges(batch.num_rows)
        )
        rows = (
            row
            for chunk in chunks
            for row in zip(*(column.to_pylist() for column in chunk.columns))
        )
        for results in batched(func(rows), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(results, arrow_type))

    return df.mapInArrow(apply, output_ddl)
