"""Column expressions for detecting failed API responses and extracting their record arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    btrim,
    coalesce,
    concat,
    concat_ws,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    ltrim,
    regexp_extract,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from pagelift.functions import json_nodes as nodes
from pagelift.functions.binding import let, takes_names

BODY_PREVIEW_LENGTH = 500

_DATA = nodes.mark_key("data")
_VALUE = nodes.mark_key("value")
_WHITESPACE = " \t\r\n"
_VALUE_START = r'"value"\s*+:\s*+(.)'


@takes_names
def unwrap(body: Column) -> Column:
    """Extract a response's records as a struct of ``shape`` and ``items`` (nodes, see :mod:`json_nodes`).

    Uses the first array found, even if empty, in this order: the body itself (shape ``array``), ``data``, ``value``,
    ``value.data`` (shape ``value_data``). Any other body, including malformed JSON, has shape ``none`` and no items.
    """

    def build_candidate(shape: str, node: Column) -> Column:
        return struct(lit(shape).alias("shape"), node.alias("node"))

    def descend(candidate: Column, depth: Column) -> Column:
        def select_child(envelope: Column) -> Column:
            data = get(envelope, 0)
            value = get(envelope, 1)
            return (
                when(depth == 2, build_candidate("value_data", data))
                .when(data.startswith("["), build_candidate("data", data))
                .otherwise(build_candidate("value", value))
            )

        envelope = nodes.parse_keys(candidate["node"], [_DATA, _VALUE])
        return coalesce(
            when(candidate["node"].startswith("{"), let(envelope, select_child)),
            candidate,
        )

    def parse_items(candidate: Column) -> Column:
        return let(
            nodes.parse_array(candidate["node"]),
            lambda items: struct(
                when(isnull(items), "none")
                .otherwise(candidate["shape"])
                .alias("shape"),
                coalesce(items, array()).alias("items"),
            ),
        )

    marked = let(btrim(body, lit(_WHITESPACE)), nodes.mark)
    return aggregate(
        lit([1, 2]), build_candidate("array", marked), descend, parse_items
    )


@takes_names
def outline(body: Column) -> Column:
    """Like :func:`unwrap`, but ``items`` only flags which elements are objects. Most bodies use the fast parser."""

    def flag_objects(parsed: Column, is_object: Callable[[Column], Column]) -> Column:
        return let(
            parsed,
            lambda result: _build_list_result(
                result["shape"], transform(result["items"], is_object)
            ),
        )

    fast_result = flag_objects(_fast_parse_list(body, nodes.ANY_OBJECT), isnotnull)
    return coalesce(fast_result, flag_objects(unwrap(body), nodes.is_object))


@takes_names
def first_objects(body: Column, count: Column) -> Column:
    """Return the first ``count`` records as compact JSON. The caller must ensure they are objects.

    With no need to distinguish objects from strings, a single parse without markers is enough. Returns null when
    the body requires :func:`unwrap`.
    """

    def to_json(objects: Column) -> Column:
        return when(
            ~nodes.may_have_overflowed(objects, body),
            transform(objects, nodes.json_of_unmarked),
        )

    return let(
        F.slice(_fast_parse_list(body, StringType())["items"], 1, count), to_json
    )


def has_failed() -> Column:
    """Check a page's ``status`` and ``is_json`` for a connection failure, HTTP error or non-JSON body."""
    return expr("status IS NULL OR status >= 400 OR NOT is_json")


def failure_kind() -> Column:
    """Classify a failed page as ``connection``, ``http`` or ``not_json``."""
    return expr(
        "CASE WHEN status IS NULL THEN 'connection' WHEN status >= 400 THEN 'http' ELSE 'not_json' END"
    )


def body_start() -> Column:
    """Truncate a failed page's ``body`` for use in error messages."""
    return substring("body", 1, BODY_PREVIEW_LENGTH)


def failure_message() -> Column:
    """Build an error message from a failed page's ``status``, ``url`` and truncated ``body``."""
    status = expr("coalesce('status ' || status, 'no response')")
    return concat_ws(": ", concat(status, lit(" from "), "url"), body_start())


def _fast_parse_list(body: Column, element_type: DataType) -> Column:
    """Extract ``shape`` and ``items`` in one parse, even if nested. Null if no array of ``element_type`` is found.

    The schema must declare ``value`` as an array or an object, so its type is guessed from the first key with that
    name. A wrong guess, like any other type mismatch, returns null and never the wrong array.
    """
    array_type = ArrayType(element_type)

    def parse(text: Column) -> Column:
        def parse_envelope(
            value_type: DataType, unwrap_value: Callable[[Column], Column]
        ) -> Column:
            envelope = nodes.fast_parse_as(
                text, StructType().add("data", array_type).add("value", value_type)
            )
            return let(
                envelope,
                lambda parsed: coalesce(
                    _build_list_result("data", parsed["data"]),
                    unwrap_value(parsed["value"]),
                ),
            )

        top_level = let(
            nodes.fast_parse_as(text, array_type),
            lambda parsed: _build_list_result("array", parsed),
        )
        flat = parse_envelope(
            array_type, lambda value: _build_list_result("value", value)
        )
        nested = parse_envelope(
            StructType().add("data", array_type),
            lambda value: _build_list_result("value_data", value["data"]),
        )
        enveloped = when(
            regexp_extract(text, _VALUE_START, 1) == "{", nested
        ).otherwise(flat)
        return when(text.startswith("["), top_level).when(
            text.startswith("{"), enveloped
        )

    return let(ltrim(body, lit(_WHITESPACE)), parse)


def _build_list_result(shape: Column | str, items: Column) -> Column:
    return when(
        isnotnull(items), struct(lit(shape).alias("shape"), items.alias("items"))
    )
