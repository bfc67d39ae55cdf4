"""Helpers for applying NumPy and Arrow functions to DataFrame columns in batches of a few megabytes."""

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

# Intermediate arrays are many times larger than the input text, so Spark's batches are sliced to this size.
SLICE_SIZE = 2**20
# Overhead added to each row's length, so that a slice of empty rows is also bounded.
_ROW_SIZE = 128


def with_arrow_columns(
    df: DataFrame,
    input_cols: Sequence[Column],
    schema: str,
    func: Callable[..., Sequence],
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns in ``schema`` by calling ``func`` with one Arrow array per input column.

    Only ``input_cols`` leave the JVM. The first must be a string, binary or array, and determines batch slicing.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_size(lengths(batch.field(0)), slice_size):
                columns = func(*batch[row_slice].flatten())
                arrays = [
                    pa.array(column, field.type)
                    for column, field in zip(columns, fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    input_struct = struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(input_cols))
    )
    # Wrap the UDF in a generator so Spark cannot copy it into downstream filters and evaluate it twice.
    output_cols = inline(array(arrow_udf(process_batches, output_schema)(input_struct)))
    return df.select(*columns_except(df, output_schema.names), output_cols)


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL string to an Arrow schema. Parsing DDL requires the JVM, so this cannot run inside a task."""
    return to_arrow_schema(StructType.fromDDL(schema))


def columns_except(df: DataFrame, names: Sequence[str]) -> list[Column]:
    """Return the columns of ``df`` that are not in ``names``, ignoring case."""
    excluded = {name.lower() for name in names}
    return [
        col("`" + name.replace("`", "``") + "`")
        for name in df.columns
        if name.lower() not in excluded
    ]


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split rows of the given sizes into contiguous slices that exceed ``limit`` by at most their last row."""
    slice_ids = start_offsets(sizes + _ROW_SIZE) // limit
    bounds = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)]
    return [slice(start, stop) for start, stop in zip(bounds, bounds[1:])]


def iter_text_chunks(
    texts: pa.Array, chunk_size: int, delimiter: bytes = rb"\s"
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield zero-copy (row slice, texts) chunks in order, batching short texts and splitting those over ``chunk_size``.

    A chunk ends after the first ``delimiter`` match past ``chunk_size`` bytes, so splits depend only on that text.
    """
    next_row = 0
    find_delimiter = re.compile(delimiter).search
    for row in np.flatnonzero(lengths(texts) > chunk_size).tolist():
        if next_row < row:
            yield slice(next_row, row), texts[next_row:row]
        next_row = row + 1
        remaining = flat_bytes(texts[row : row + 1])
        while len(remaining):
            stop = (
                match.end()
                if (match := find_delimiter(remaining, chunk_size))
                else len(remaining)
            )
            yield slice(row, next_row), to_string_array(remaining[:stop], [stop])
            remaining = remaining[stop:]
    if next_row < len(texts):
        yield slice(next_row, len(texts)), texts[next_row:]


def lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list, with 0 for nulls."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_func(values).fill_null(0).to_numpy().astype(np.int64)


def start_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each row's start offset, the exclusive prefix sum of ``sizes``."""
    return np.cumsum(sizes) - sizes


def flat_bytes(texts: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes of ``texts``, which must not contain nulls."""
    _, offset_buffer, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)
    return np.frombuffer(data or b"", np.uint8)[
        offsets[binary.offset] : offsets[binary.offset + len(binary)]
    ]


def to_string_array(data: bytes | np.ndarray, sizes: Sequence[int]) -> pa.Array:
    """Split UTF-8 bytes into consecutive strings of the given sizes without copying."""
    offsets = np.append(0, np.cumsum(sizes, dtype=np.int64))
    return pa.LargeStringArray.from_buffers(
        len(sizes), pa.py_buffer(offsets), pa.py_buffer(data)
    )


def to_list_array(values: pa.Array | np.ndarray, sizes: Sequence[int]) -> pa.ListArray:
    """Group ``values`` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )
