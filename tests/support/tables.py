"""Read and write Parquet input tables as plain Python rows, without Spark."""

from collections import namedtuple
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pagelift.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def get_arrow_schema(table_name: str) -> pa.Schema:
    columns = (column.split() for column in SCHEMAS[table_name].split(","))
    return pa.schema([(name, _ARROW_TYPES[sql_type]) for name, sql_type in columns])


def append_rows(data_dir: Path, table_name: str, rows: Iterable[tuple]) -> None:
    """Append rows to a table as a new Parquet part file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = get_arrow_schema(table_name)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


class Tables:
    """Expose each table in a data directory as an attribute holding a list of its distinct rows."""

    def __init__(self, data_dir: Path | str):
        self._data_dir = Path(data_dir)

    def __getattr__(self, table_name: str) -> list:
        if table_name not in SCHEMAS:
            raise AttributeError(table_name)
        arrow_table = pq.read_table(self._data_dir / f"{table_name}.parquet")
        row_type = namedtuple(table_name, arrow_table.column_names)
        rows = list(dict.fromkeys(row_type(**row) for row in arrow_table.to_pylist()))
        setattr(self, table_name, rows)
        return rows
