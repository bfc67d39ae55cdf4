"""Every nested path in a column of records."""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelift.sources.http import parse_json

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
}


def count_json_paths(records: DataFrame) -> DataFrame:
    """Per ``entity``, ``json_path`` and ``json_type``: how many values there are, and in how many records.

    A path is spelled like a JSON Pointer, with ``*`` for any array index. Expressions cannot recurse to an unknown
    depth, so each task descends in Python and hands only its batch totals to the shuffle.
    """

    def paths_in(record: dict) -> Iterator[tuple[str, str]]:
        containers = [("", record)]
        while containers:
            parent, container = containers.pop()
            children = (
                container.items()
                if isinstance(container, dict)
                else (("*", item) for item in container)
            )
            for key, value in children:
                path = f"{parent}/{key.replace('~', '~0').replace('/', '~1')}"
                yield path, _JSON_TYPES.get(type(value), "null")
                if isinstance(value, (dict, list)):
                    containers.append((path, value))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes = Counter()
            for entity, text in zip(
                batch["entity"].to_pylist(), batch["record"].to_pylist()
            ):
                _, record = parse_json(text, parse_int=float)
                if isinstance(record, dict):
                    shapes[entity, tuple(paths_in(record))] += 1
            totals = [
                # A key may hold half a surrogate pair, which UTF-8 cannot express.
                (
                    entity,
                    path.encode(errors="replace").decode(),
                    json_type,
                    values * times,
                    times,
                )
                for (entity, shape), times in shapes.items()
                for (path, json_type), values in Counter(shape).items()
            ]
            if totals:
                yield pa.record_batch(list(map(list, zip(*totals))), names=names)

    names = ["entity", "json_path", "json_type", "value_count", "record_count"]
    schema = "entity string, json_path string, json_type string, value_count bigint, record_count bigint"
    totals = records.select("entity", "record").mapInArrow(count, schema)
    return totals.groupBy(*names[:3]).agg(
        *(F.sum(name).alias(name) for name in names[3:])
    )
