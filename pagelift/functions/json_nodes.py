"""Strict, type-preserving parsing on top of ``from_json``.

With a string schema, ``from_json`` preserves key order and arbitrarily large integers, which variants and inferred
schemas lose. It has two limitations, which this module works around without a second parse:

* It returns ``7`` and ``"7"``, or ``[1]`` and ``"[1]"``, as the same string. :func:`mark` inserts a space after
  every quote, which is valid inside and outside strings, so that only strings are returned with a leading space.
* It ignores trailing content after the first value. These parsers wrap the input in an array and append a random
  sentinel, which is parsed as the second element only if the input is exactly one value.

The rare inputs that exceed its limits fall back to :mod:`json_limits`. The ``fast_parse_*`` functions skip this
fallback and return null for such inputs.

A *node* is a single value parsed from marked JSON, with SQL null representing JSON null. Array and object nodes are
themselves marked JSON and can be parsed further.
"""

import secrets
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    concat,
    contains,
    decode,
    from_json,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    map_values,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    substring,
    to_json,
    transform,
    translate,
    unhex,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from pagelift.functions import json_limits
from pagelift.functions.binding import let, takes_names
from pagelift.functions.json_limits import CORRUPT_RECORD_COLUMN, STRICT_OPTIONS

_SENTINEL = secrets.token_hex(8)
_SENTINEL_OBJECT = f'{{"{_SENTINEL}":"{_SENTINEL}"}}'
_UNICODE_ESCAPED_QUOTE = r"(?<!\\)((?:\\\\)*+)\\u0022"
_ESCAPE_OR_PLAIN = r"\\uD[89AB]..\\uD[C-F]..|\\u....|\\.|[^\\]++"

#: Matches any object in :func:`fast_parse_as`. Members are validated and skipped, which is much cheaper than reading.
ANY_OBJECT = StructType([StructField(_SENTINEL, StringType())])


def mark(text: Column) -> Column:
    """Insert a space after every quote to prepare JSON for the parsers below. This never affects validity."""
    normalized = when(
        contains(text, lit(r"\u0022")),
        regexp_replace(text, _UNICODE_ESCAPED_QUOTE, r'$1\\"'),
    ).otherwise(text)
    return replace(normalized, lit('"'), lit('" '))


def mark_key(key: str) -> str:
    """Return ``key`` as it appears in marked JSON."""
    return " " + key.replace('"', '" ')


def parse_value(marked: Column) -> Column:
    """Return a single-element array containing the root node, or null for invalid JSON."""
    return let(
        parse_array(concat(lit("["), marked, lit("]"))),
        lambda items: when(size(items) == 1, items),
    )


def parse_array(marked: Column) -> Column:
    """Parse an array node into its element nodes. Return null for any other node."""
    fast_result = _parse_single_value(
        marked,
        ArrayType(StringType()),
        f'["{_SENTINEL}"]',
        lambda sentinel: get(sentinel, 0),
        lambda items: items,
    )
    return when(
        marked.startswith("["),
        coalesce(fast_result, _parse_oversized(marked, json_limits.children)),
    )


def parse_object(text: Column) -> Column:
    """Parse a marked or unmarked object into a raw map that may have duplicate keys. Return null for other input."""
    return coalesce(fast_parse_object(text), _parse_oversized_object(text))


def parse_keys(text: Column, keys: Sequence[str]) -> Column:
    """Extract the values of ``keys`` as an array, skipping other members. Return null if the input is not an object.

    For marked JSON, the keys must first be converted with :func:`mark_key`.
    """
    return coalesce(
        fast_parse_keys(text, keys),
        let(_parse_oversized_object(text), lambda parsed: _get_values(parsed, keys)),
    )


def fast_parse_object(text: Column) -> Column:
    return _parse_single_value(
        text,
        MapType(StringType(), StringType()),
        _SENTINEL_OBJECT,
        lambda sentinel: sentinel[_SENTINEL],
        map_values,
    )


def fast_parse_keys(text: Column, keys: Sequence[str]) -> Column:
    field_names = list(dict.fromkeys([*keys, _SENTINEL]))

    def extract_values(parsed: Column) -> Column:
        if len({name.lower() for name in field_names}) == len(field_names):
            return _get_values(parsed, keys)
        # The parser is case-sensitive ("id" vs. "ID"), but struct field lookup by name is not.
        return _get_values(
            parsed.cast(_build_string_schema(map(str, range(len(field_names))))),
            [str(field_names.index(key)) for key in keys],
        )

    return _parse_single_value(
        text,
        _build_string_schema(field_names),
        _SENTINEL_OBJECT,
        lambda sentinel: sentinel[_SENTINEL],
        extract_values,
        extract_values,
    )


def fast_parse_as(text: Column, value_type: ArrayType | StructType) -> Column:
    """Parse JSON as a struct, or as an array of strings or of ``ANY_OBJECT``. Return null on any type mismatch.

    Callers must still check non-string values that were read as strings with :func:`may_have_overflowed`.
    """
    if isinstance(value_type, StructType):
        return _parse_single_value(
            text,
            StructType([*value_type, *ANY_OBJECT]),
            _SENTINEL_OBJECT,
            lambda sentinel: sentinel[_SENTINEL],
        )
    if value_type.elementType == ANY_OBJECT:
        return _parse_single_value(
            text,
            value_type,
            f"[{_SENTINEL_OBJECT}]",
            lambda sentinel: get(sentinel, 0)[_SENTINEL],
        )
    return _parse_single_value(
        text, value_type, f'["{_SENTINEL}"]', lambda sentinel: get(sentinel, 0)
    )


def may_have_overflowed(values: Column, text: Column) -> Column:
    """Check whether the ``values`` array parsed from ``text`` may contain a number that overflowed a double."""
    return array_join(values, "").contains("Infinity") & text.rlike(
        json_limits.MAY_OVERFLOW
    )


def pluck(items: Column, key: str) -> Column:
    """Extract ``key`` from each node in an array, with null for missing keys and non-objects."""
    return transform(
        items, lambda item: when(is_object(item), parse_keys(item, [mark_key(key)])[0])
    )


@takes_names
def kind_of(node: Column) -> Column:
    """Return the node's type: ``null``, ``string``, ``object``, ``array``, ``boolean``, ``integer`` or ``fraction``."""
    return (
        when(isnull(node), "null")
        .when(node.startswith(" "), "string")
        .when(node.startswith("{"), "object")
        .when(node.startswith("["), "array")
        .when(node.isin("true", "false"), "boolean")
        # Floats are always normalized to include a decimal point, unless they overflow a double.
        .when(node.contains(".") | node.contains("e") | node.contains("E"), "fraction")
        .otherwise("integer")
    )


def is_object(node: Column) -> Column:
    """Check whether the node is an object. The result is never null."""
    return coalesce(node.startswith("{"), lit(False))


def decode_string(string_node: Column) -> Column:
    """Return the decoded content of a string node or marked key."""
    return substring(_unmark(string_node), 2, 2**31 - 1)


def text_of(node: Column) -> Column:
    """Convert a node to text: the content for strings, null for null, and compact JSON for other types."""
    return when(node.startswith(" "), decode_string(node)).otherwise(
        _normalize_escapes(_unmark(node), node)
    )


@takes_names
def json_of(node: Column) -> Column:
    """Serialize a node as compact JSON, with strings quoted and null written as the literal ``null``."""
    return (
        when(isnull(node), "null")
        .when(node.startswith(" "), quote(decode_string(node)))
        .otherwise(_normalize_escapes(_unmark(node), node))
    )


def json_of_unmarked(value: Column) -> Column:
    """Serialize an object or array parsed from unmarked JSON, in the same format as :func:`json_of`."""
    return _normalize_escapes(value, value)


def quote(content: Column) -> Column:
    """Encode arbitrary text as a JSON string literal."""
    return let(
        btrim(to_json(array(content)), lit("[]")),
        lambda quoted: _normalize_escapes(quoted, quoted),
    )


def _parse_single_value(
    text: Column,
    value_type: DataType,
    sentinel_json: str,
    get_sentinel: Callable[[Column], Column],
    get_nodes: Callable[[Column], Column] | None = None,
    finalize: Callable[[Column], Column] = lambda value: value,
) -> Column:
    """Parse exactly one ``value_type`` value and apply ``finalize``. Return null for other input or numeric overflow.

    ``sentinel_json`` is a value of the same type containing ``_SENTINEL``, which ``get_sentinel`` extracts.
    ``get_nodes`` returns a value's nodes as an array; if omitted, the overflow check is skipped.
    """
    wrapped = concat(lit('{"pair":['), text, lit(f",{sentinel_json}]}}"))
    schema = StructType(
        [
            StructField("pair", ArrayType(value_type)),
            StructField(CORRUPT_RECORD_COLUMN, StringType()),
        ]
    )

    def extract_if_valid(parsed: Column) -> Column:
        value = get(parsed["pair"], 0)
        sentinel = get(parsed["pair"], 1)
        overflowed = (
            may_have_overflowed(get_nodes(value), text) if get_nodes else lit(False)
        )
        return when(
            isnull(parsed[CORRUPT_RECORD_COLUMN])
            & (get_sentinel(sentinel) == _SENTINEL)
            & ~overflowed,
            finalize(value),
        )

    return let(from_json(wrapped, schema, STRICT_OPTIONS), extract_if_valid)


def _parse_oversized(text: Column, parse: Callable[[Column], Column]) -> Column:
    return when(text.rlike(json_limits.MAY_EXCEED_PARSER), parse(text))


def _parse_oversized_object(text: Column) -> Column:
    return when(text.rlike(r"\A\s*\{"), _parse_oversized(text, json_limits.members))


def _get_values(parsed: Column, keys: Sequence[str]) -> Column:
    return when(isnotnull(parsed), array(*(parsed[key] for key in keys)))


def _build_string_schema(keys: Iterable[str]) -> StructType:
    return StructType([StructField(key, StringType()) for key in keys])


def _unmark(node: Column) -> Column:
    return replace(node, lit('" '), lit('"'))


def _normalize_escapes(json: Column, source: Column) -> Column:
    """Decode the escaped surrogate pairs that Spark writes for emoji, and lowercase the hex digits of other escapes.

    ``source`` is a column with the same escapes as ``json`` that is cheap to search.
    """

    def normalize_fragment(fragment: Column) -> Column:
        surrogates = unhex(replace(fragment, lit("\\u")))
        return (
            when(~fragment.startswith("\\u"), fragment)
            .when(length(fragment) == 12, decode(surrogates, "UTF-16BE"))
            .otherwise(translate(fragment, "ABCDEF", "abcdef"))
        )

    fragments = regexp_extract_all(json, lit(_ESCAPE_OR_PLAIN), 0)
    return when(
        source.contains("\\u"), array_join(transform(fragments, normalize_fragment), "")
    ).otherwise(json)
