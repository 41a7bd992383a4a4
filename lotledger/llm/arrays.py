"""Task-side helpers to limit Arrow batch sizes and view ragged columns as flat NumPy arrays."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lotledger.shipping import ship_package

Batches = Iterable[pa.RecordBatch]


def map_partitions(
    rows: DataFrame, work: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Ship this package to the executors and apply ``work`` to each partition's Arrow batches."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(work, schema)


def map_column(
    rows: DataFrame,
    column: str,
    work: Callable[[pa.Array], list[pa.Array]],
    output_ddl: str,
    max_bytes: int,
) -> DataFrame:
    """Replace a string or binary column with the ``output_ddl`` columns computed by ``work``."""
    schema = StructType([*rows.drop(column).schema, *StructType.fromDDL(output_ddl)])
    column_names = schema.names

    def replace_column(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, column, max_bytes):
            passthrough_columns = batch.drop_columns(column).columns
            yield pa.record_batch(
                [*passthrough_columns, *work(batch[column])], column_names
            )

    return map_partitions(rows, replace_column, schema)


def split_batches_by_bytes(
    batches: Batches, column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most ``max_bytes`` of ``column``. Oversized rows are yielded alone."""
    for batch in batches:
        for start, end in slices(to_flat_bytes(batch[column])[1], max_bytes):
            yield batch.slice(start, end - start)


def slices(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield item index ranges spanning at most ``max_size``. Oversized items are yielded alone."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield start, end
        start = end


def to_flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes and zero-based offsets of a string or binary array."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    is_large_type = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(
        offsets, "i8" if is_large_type else "i4", values.offset + len(values) + 1
    )
    offsets = offsets[values.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split a flat array at ``offsets`` into an Arrow binary array with one value per segment."""
    byte_offsets = pa.array(np.asarray(offsets, np.int64) * values.itemsize).cast(
        pa.int32()
    )
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def concat_binary_groups(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary values within each group delimited by ``offsets``."""
    data, byte_offsets = to_flat_bytes(values)
    return to_binary_array(data, byte_offsets[offsets])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def lookup_row_indices(table: pa.Array | pa.ChunkedArray, keys: pa.Array) -> np.ndarray:
    """Return the row index in a large table for each of a few distinct keys, or -1 if absent."""
    key_indices = pc.index_in(table, value_set=keys).fill_null(-1).to_numpy()
    matched_rows = np.flatnonzero(key_indices >= 0)
    row_indices = np.full(len(keys), -1, np.int32)
    row_indices[key_indices[matched_rows]] = matched_rows
    return row_indices


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values
