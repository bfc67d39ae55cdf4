"""Parse the JSON string column ``record`` into regular columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    expr,
    isnotnull,
    isnull,
    lit,
    map_keys,
    size,
    try_element_at,
    when,
)

from pagelift.functions import json_text
from pagelift.functions.binding import with_pushdown_barrier
from pagelift.functions.scalars import CONVERTERS, to_utc

ID_KEY = "id"
UPDATE_KEY = "lastUpdate"


@dataclass(frozen=True)
class Field:
    """A typed column and the top-level key it is read from. See ``scalars.CONVERTERS`` for the supported types."""

    column: str
    key: str
    sql_type: str


def with_record_metadata(rows: DataFrame, **extra_keys: str) -> DataFrame:
    """Add ``is_record``, ``record_id``, ``updated_at`` and a string column per ``extra_keys`` entry (name to key).

    ``record_id`` is ``id`` as a string, or null if empty, so 7 and "7" are the same id. ``updated_at`` is
    ``lastUpdate`` in UTC. If ``record`` is not a JSON object, all added columns except ``is_record`` are null.
    """
    parsed = rows.withColumn(
        "picked",
        with_pushdown_barrier(
            json_text.pick("record", (ID_KEY, UPDATE_KEY, *extra_keys.values()))
        ),
    )
    return parsed.selectExpr(
        "* EXCEPT (picked)",
        "picked IS NOT NULL AS is_record",
        "nullif(picked[0], '') AS record_id",
        "picked[1] AS updated_at",
        *(
            f"picked[{index}] AS {name}"
            for index, name in enumerate(extra_keys, start=2)
        ),
    ).withColumn("updated_at", to_utc("updated_at"))


def with_update_times(rows: DataFrame) -> DataFrame:
    """Add only ``updated_at``, for rows that already have a ``record_id`` independent of the id in their JSON."""
    parsed = rows.withColumn(
        "updated_at", with_pushdown_barrier(json_text.pick("record", (UPDATE_KEY,))[0])
    )
    return parsed.withColumn("updated_at", to_utc("updated_at"))


def with_keys(rows: DataFrame, condition: str = "true") -> DataFrame:
    """Add ``keys``, the record's distinct top-level keys in document order, or null if it is not a JSON object.

    Rows that do not match ``condition`` are not parsed and also get null.
    """
    return rows.withColumn(
        "keys",
        with_pushdown_barrier(when(expr(condition), json_text.object_keys("record"))),
    )


def with_fields(rows: DataFrame) -> DataFrame:
    """Add ``fields`` (a map of key to string value) and ``record_id`` in a single parse, for jobs that need both."""
    parsed = rows.withColumn(
        "fields", with_pushdown_barrier(json_text.fields("record"))
    )
    return parsed.selectExpr("*", f"nullif(fields['{ID_KEY}'], '') AS record_id")


def explode_members(rows: DataFrame) -> DataFrame:
    """Explode each object into one row per top-level key, with ``key`` and ``node`` as nodes (see ``json_nodes``).

    An empty object produces one row with a null key. ``opens_record`` is true on exactly one row per object, so
    that records can be counted in the same pass as their keys.
    """
    objects = rows.withColumn(
        "members", with_pushdown_barrier(json_text.marked_members("record"))
    ).where("members IS NOT NULL")
    exploded = objects.selectExpr(
        "* EXCEPT (record, members)", "posexplode_outer(members) AS (place, key, node)"
    )
    return exploded.selectExpr(
        "* EXCEPT (place)", "coalesce(place, 0) = 0 AS opens_record"
    )


def align_to_columns(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Replace ``record`` with one string column per entry of ``columns`` (name to key), null where a key is missing.

    ``other_keys`` counts the unmapped keys. Rows whose ``record`` is not a JSON object are dropped.
    """
    objects = with_fields(rows).where("fields IS NOT NULL")
    mapped_keys = array(*map(lit, columns.values()))
    return objects.select(
        *(name for name in rows.columns if name != "record"),
        *(
            try_element_at("fields", lit(key)).alias(name)
            for name, key in columns.items()
        ),
        size(array_except(map_keys("fields"), mapped_keys)).alias("other_keys"),
    )


def convert_fields(rows: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add one typed column per field, plus a ``problem`` column.

    Values that fail conversion become null, and ``problem`` holds the first failing key. It is ``not_object`` if
    ``record`` is not a JSON object, and null for a valid row.
    """
    raw_values = [expr(f"picked[{index}]") for index in range(len(fields))]
    typed = rows.withColumn(
        "picked",
        with_pushdown_barrier(
            json_text.pick("record", tuple(field.key for field in fields))
        ),
    )
    typed = typed.withColumns(
        {
            field.column: CONVERTERS[field.sql_type](raw)
            for field, raw in zip(fields, raw_values)
        }
    )
    problem = when(isnull("picked"), "not_object")
    for field, raw in zip(fields, raw_values):
        problem = problem.when(isnotnull(raw) & isnull(field.column), field.key)
    return typed.withColumn("problem", problem).drop("picked")
