"""Nested records as the rows of linked flat tables: objects become columns, and arrays become child tables.

A value's *path* is spelled like a JSON Pointer, with ``*`` in a key written ``~2``. The record and each array element
is a row. Its table's path is its own with ``*`` for every position, and its columns are the paths from it to the
strings, numbers and booleans that no inner array holds.
"""

import math
import sys
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagelift.sources.http import parse_json

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TABLE_ROW_SCHEMA = "table_path string, parent_table string, row_path string, parent_path string, cells map<string, string>"
_ROWS_PER_BATCH = 4096


def unnest_records(records: DataFrame) -> DataFrame:
    """Replace each ``record`` by its rows, with their paths, those of their parents, and their ``cells`` by column.

    The record itself is the row with empty paths and null parents. Nulls are no cells, strings are never parsed, and a
    text that is no object gives no row. Expressions cannot recurse to an unknown depth, so each task descends in
    Python. Nothing is shuffled.
    """
    added = StructType.fromDDL(_TABLE_ROW_SCHEMA)
    kept = records.drop("record").schema
    fields = to_arrow_schema(added)

    def unnest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (
                (owner, *row)
                for owner, text in enumerate(batch["record"].to_pylist())
                for row in _unnest_record(text)
            )
            while some := list(islice(rows, _ROWS_PER_BATCH)):
                owners, *columns = zip(*some)
                given = batch.drop_columns("record").take(list(owners))
                yield pa.record_batch(
                    [*given.columns, *map(list, columns)],
                    pa.schema([*given.schema, *fields]),
                )

    return records.mapInArrow(unnest, StructType([*kept, *added]))


def _unnest_record(text: str | None) -> Iterator[tuple]:
    _, record = parse_json(
        text,
        parse_int=lambda digits: "0" if digits == "-0" else digits,
        parse_float=_normalize_float,
    )
    waiting = [("", None, "", None, record)] if isinstance(record, dict) else []
    while waiting:
        table, parent_table, row, parent, top = waiting.pop()
        cells, values = {}, [("", top)]
        while values:
            column, value = values.pop()
            if isinstance(value, dict):
                values += [
                    (f"{column}/{_escape_path_segment(key)}", value[key])
                    for key in reversed(value)
                ]
            elif isinstance(value, list):
                child_table = f"{table}{column}/*"
                waiting += [
                    (child_table, table, f"{row}{column}/{at}", row, item)
                    for at, item in enumerate(value)
                ]
            elif value is not None:
                cells[column] = (
                    _sanitize_surrogates(value)
                    if isinstance(value, str)
                    else str(value).lower()
                )
        yield table, parent_table, row, parent, list(cells.items())


def _normalize_float(fraction: str) -> str:
    """A number too large for a double keeps its spelling."""
    return repr(value) if math.isfinite(value := float(fraction)) else fraction


def _escape_path_segment(key: str) -> str:
    return (
        _sanitize_surrogates(key)
        .replace("~", "~0")
        .replace("/", "~1")
        .replace("*", "~2")
    )


def _sanitize_surrogates(text: str) -> str:
    """JSON may hold half a surrogate pair, which UTF-8 cannot express."""
    return text if text.isascii() else text.encode(errors="replace").decode()
