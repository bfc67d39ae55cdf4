"""Build API requests from export settings. Each expression reads the columns named in its docstring."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    expr,
    format_string,
    isnotnull,
    lit,
    map_entries,
    map_keys,
    sort_array,
    transform,
    when,
)

from pagelift.functions import json_nodes as nodes
from pagelift.functions.binding import let, takes_names
from pagelift.functions.json_text import (
    compact,
    merge_objects,
    entries_to_json,
    object_keys,
)

DEFAULT_TAKE = 100
DEFAULT_FORMAT = "jsonl"
FORMATS = ("jsonl", "csv")
PAGING_KEYS = ("skip", "take")
# JSON values, in compact form, that mean "no filter".
_EMPTY_FILTERS = ("null", "false", "0", "0.0", "-0.0", '""', "[]")


def http_method() -> Column:
    """Return ``GET`` or ``POST`` based on ``pagination``, or null for an unknown style."""
    return expr("CASE pagination WHEN 'query' THEN 'GET' WHEN 'body' THEN 'POST' END")


def url() -> Column:
    """Strip trailing slashes from ``base_url`` and append ``path``."""
    return expr("trim(TRAILING '/' FROM base_url) || path")


def auth_kind() -> Column:
    """Return ``key``, ``token`` or ``both`` based on which of ``api_key`` and ``token`` are non-empty, else null."""
    return expr(
        "CASE WHEN api_key <> '' AND token <> '' THEN 'both' WHEN api_key <> '' THEN 'key'"
        " WHEN token <> '' THEN 'token' END"
    )


def out_format() -> Column:
    """Return ``out_format``, or the default format if it is null."""
    return coalesce("out_format", lit(DEFAULT_FORMAT))


def resolve_output_path() -> Column:
    """Return ``output_path``, or ``<entity>.<format>`` if it is null or empty."""
    return coalesce(
        expr("nullif(output_path, '')"), concat_ws(".", "entity", out_format())
    )


def first_page_size() -> Column:
    """Return the page size of the first request: ``take`` or the default, capped at ``max_records``."""
    return expr(f"least(coalesce(take, {DEFAULT_TAKE}), max_records)")


@takes_names
def filter_problem() -> Column:
    """Validate ``filter_json`` and return an error code, or null if it is valid.

    ``bad_filter`` means it is neither an object nor an empty value. ``paging_in_filter`` means it would override the
    pagination parameters, causing the export to loop on one page, stop early or fetch overlapping pages.
    """
    paging_keys = array(*map(lit, PAGING_KEYS))
    return let(
        compact(expr("coalesce(nullif(filter_json, ''), 'null')")),
        lambda value: (
            when(value.isin(*_EMPTY_FILTERS), None)
            .when(~nodes.is_object(value), "bad_filter")
            .when(arrays_overlap(object_keys(value), paging_keys), "paging_in_filter")
        ),
    )


def build_request_params(skip: Column, take: Column) -> Column:
    """Merge ``default_body`` (POST only), pagination and ``filter_json``, in that order, into a key-to-node map.

    The merge is shallow, so a filter key replaces the entire default value.
    """
    paging_json = format_string('{"skip":%d,"take":%d}', skip, take)
    return merge_objects(
        expr("IF(pagination = 'body', default_body, NULL)"),
        paging_json,
        col("filter_json"),
    )


@takes_names
def request_json(skip: Column, take: Column) -> Column:
    """Serialize the result of :func:`build_request_params` as compact JSON with sorted top-level keys."""
    return entries_to_json(sort_array(map_entries(build_request_params(skip, take))))


@takes_names
def query_values(node: Column) -> Column:
    """Return the query string values for one parameter: an array's items, an object's keys, or the scalar itself."""
    keys = array_distinct(map_keys(nodes.parse_object(node)))
    values = coalesce(
        nodes.parse_array(node), when(nodes.is_object(node), keys), array(node)
    )
    return transform(
        F.filter(values, isnotnull),
        lambda value: when(value == "true", "True")
        .when(value == "false", "False")
        .otherwise(nodes.text_of(value)),
    )
