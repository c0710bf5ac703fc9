"""Split a task's Arrow batches into size-limited blocks and read them as NumPy arrays."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MEGABYTE = 1 << 20


def map_blocks(
    column: Column | str,
    func: Callable[[pa.LargeBinaryArray], pa.Array],
    result_type: str,
    block_bytes: int = MEGABYTE,
) -> Column:
    """Apply ``func`` to a string or binary column in blocks of roughly ``block_bytes``.

    ``func`` receives binary values, with nulls replaced by empty bytes. Values are never split.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in iter_blocks(batch, block_bytes):
                yield func(block)
                # Arrow's memory pool would otherwise stay at its peak allocation.
                pa.default_memory_pool().release_unused()

    return F.arrow_udf(apply, result_type)(column)


def iter_blocks(values: pa.Array, block_bytes: int) -> Iterator[pa.LargeBinaryArray]:
    """Yield consecutive slices of ``values`` that exceed ``block_bytes`` by at most one value."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets = flatten_binary(values)
    start = 0
    while start < len(values):
        stop = min(
            int(np.searchsorted(offsets, offsets[start] + block_bytes)), len(values)
        )
        yield values[start:stop]
        start = stop


def flatten_binary(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of ``values``, and the value offsets."""
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def cut(items: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Split ``items`` into binary values at ``offsets``. The inverse of ``flatten_binary``."""
    byte_offsets = np.asarray(offsets, np.int64) * items.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(items)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)


def take_and_concat(
    lookup: pa.LargeBinaryArray, indices: pa.Array, offsets: np.ndarray
) -> pa.BinaryArray:
    """Take ``indices`` from ``lookup`` and concatenate each group delimited by ``offsets``."""
    data, value_offsets = flatten_binary(lookup.take(indices))
    return cut(data, value_offsets[offsets]).cast(pa.binary())


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert ``lengths`` to start offsets, followed by the final end offset."""
    lengths = (
        lengths if isinstance(lengths, np.ndarray) else np.fromiter(lengths, np.int64)
    )
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str, max_rows: int
) -> Iterator[pa.Table]:
    """Yield consecutive rows with the same integer ``key``, in chunks of at most ``max_rows``."""
    buffer, buffered_rows, current_key = [], 0, None
    for batch in batches:
        keys = batch[key].to_numpy()
        start = 0
        for end in [*np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]:
            while start < end:
                if buffer and (keys[start] != current_key or buffered_rows == max_rows):
                    yield pa.Table.from_batches(buffer)
                    buffer, buffered_rows = [], 0
                num_rows = min(end - start, max_rows - buffered_rows)
                buffer.append(batch.slice(start, num_rows))
                buffered_rows = buffered_rows + num_rows
                current_key = keys[start]
                start = start + num_rows
    if buffer:
        yield pa.Table.from_batches(buffer)
