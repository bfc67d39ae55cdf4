"""Column expressions for records stored as JSON strings.

Parsing is strict. Keys are matched exactly, and a dot in a key does not indicate nesting. A duplicate key keeps its
first position and its last value.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    concat,
    concat_ws,
    create_map,
    flatten,
    get,
    isnotnull,
    lit,
    map_contains_key,
    map_entries,
    map_filter,
    map_keys,
    map_values,
    map_zip_with,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    transform_keys,
    transform_values,
    unhex,
    when,
)

from pagelift.functions import json_nodes as nodes
from pagelift.functions.binding import let, takes_names
from pagelift.functions.maps import map_with_last_values


@takes_names
def is_json(text: Column) -> Column:
    """Check whether the input is exactly one JSON value. Return false for null."""
    return isnotnull(nodes.parse_value(text))


@takes_names
def compact(text: Column) -> Column:
    """Minify JSON to one line without unnecessary whitespace or escapes. Return null for invalid JSON."""
    return get(transform(let(nodes.mark(text), nodes.parse_value), nodes.json_of), 0)


@takes_names
def object_keys(text: Column) -> Column:
    """Return an object's distinct top-level keys in source order, or null for other input."""
    return array_distinct(map_keys(nodes.parse_object(text)))


@takes_names
def marked_members(text: Column) -> Column:
    """Parse an object into a map whose keys and values are nodes (:mod:`json_nodes`). Return null for other input."""

    def deduplicate_keys(raw_map: Column) -> Column:
        return when(
            _has_duplicate_keys(raw_map),
            map_with_last_values(map_keys(raw_map), map_values(raw_map)),
        ).otherwise(raw_map)

    return let(let(nodes.mark(text), nodes.parse_object), deduplicate_keys)


@takes_names
def members(text: Column) -> Column:
    """Parse an object into a map from decoded key to node. Return null for other input."""
    return transform_keys(marked_members(text), lambda key, _: nodes.decode_string(key))


@takes_names
def fields(text: Column) -> Column:
    """Parse an object into a map from key to text value. Return null for other input."""
    fallback = transform_values(members(text), lambda _, node: nodes.text_of(node))

    def try_fast_path(raw_map: Column) -> Column:
        return when(
            ~_has_duplicate_keys(raw_map) & ~_has_escapes(map_values(raw_map)), raw_map
        )

    return coalesce(let(nodes.fast_parse_object(text), try_fast_path), fallback)


@takes_names
def pick(text: Column, keys: tuple[str, ...]) -> Column:
    """Return the text values of ``keys`` as an array, or null for a non-object. Cheaper than :func:`fields`."""
    fast_result = let(
        nodes.fast_parse_keys(text, keys),
        lambda values: when(~_has_escapes(values), values),
    )
    value_nodes = let(
        nodes.mark(text),
        lambda marked: nodes.parse_keys(marked, [*map(nodes.mark_key, keys)]),
    )
    return coalesce(fast_result, transform(value_nodes, nodes.text_of))


def merge_objects(*texts: Column) -> Column:
    """Shallow-merge JSON objects into a map, with later values taking precedence. Non-objects are ignored."""
    entries = transform(
        array(*texts), lambda text: coalesce(map_entries(members(text)), array())
    )
    return let(
        flatten(entries),
        lambda flattened: map_with_last_values(flattened["key"], flattened["value"]),
    )


def entries_to_json(entries: Column) -> Column:
    """Serialize key-to-node map entries as a compact JSON object, preserving their order."""
    pairs = transform(
        entries,
        lambda e: concat_ws(":", nodes.quote(e["key"]), nodes.json_of(e["value"])),
    )
    return concat(lit("{"), array_join(pairs, ","), lit("}"))


@takes_names
def with_values(text: Column, replacements: Column) -> Column:
    """Update an object's existing keys with the nodes in the ``replacements`` map and return compact JSON."""

    def replace_value(key: Column, node: Column) -> Column:
        return when(map_contains_key(replacements, key), replacements[key]).otherwise(
            node
        )

    return entries_to_json(map_entries(transform_values(members(text), replace_value)))


@takes_names
def content_digest(text: Column) -> Column:
    """Compute a SHA-256 hash that is equal for two objects if and only if they have no :func:`differences`."""
    non_null_fields = map_filter(fields(text), lambda _, value: isnotnull(value))
    return unhex(sha2(to_json(sort_array(map_entries(non_null_fields))), 256))


@takes_names
def differences(old: Column, new: Column) -> Column:
    """Map each top-level key whose text value changed to ``(old_text, new_text)``.

    Key order, whitespace, escaping and null versus missing are ignored, and non-objects are treated as empty
    objects. Identical strings, the common case between two exports, skip parsing entirely.
    """
    field_maps = transform(
        array(old, new), lambda text: coalesce(fields(text), create_map())
    )
    value_pairs = let(
        field_maps,
        lambda maps: map_zip_with(
            maps[0],
            maps[1],
            lambda _, before, after: struct(
                before.alias("old_text"), after.alias("new_text")
            ),
        ),
    )
    changed_fields = map_filter(
        value_pairs, lambda _, pair: ~pair["old_text"].eqNullSafe(pair["new_text"])
    )
    return when(old.eqNullSafe(new), create_map()).otherwise(changed_fields)


def _has_escapes(values: Column) -> Column:
    """Check for Unicode escapes. Nearly all values have none and can be used as parsed, without building nodes."""
    return array_join(values, "").contains("\\u")


def _has_duplicate_keys(raw_map: Column) -> Column:
    return size(array_distinct(map_keys(raw_map))) < size(raw_map)
