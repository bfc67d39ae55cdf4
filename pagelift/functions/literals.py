"""Convert Python-style literals in legacy CSV exports, such as ``{'a': None}``, back to JSON."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    create_map,
    format_string,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    shiftright,
    substring,
    to_json,
    transform,
    try_element_at,
    when,
    zip_with,
)

from pagelift.functions import json_nodes as nodes
from pagelift.functions.binding import let, takes_names
from pagelift.functions.json_text import compact, is_json
from pagelift.functions.scalars import JSON_NUMBER

_STRING = r"""'(?:[^'\\\r\n]++|\\.)*+'|"(?:[^"\\\r\n]++|\\.)*+\""""
_TOKEN = rf"(?s){_STRING}|[\w.+-]++|[^ \t\r\n]"
_PASSTHROUGH_TOKEN = rf"\A(?:{JSON_NUMBER}|[\[\]{{}},:])\z"
_STRING_FRAGMENT = r"(?s)\\(?:x\p{XDigit}{2}|u\p{XDigit}{4}|U00(?:0\p{XDigit}|10)\p{XDigit}{4}|[0-7]{1,3}|.)|[^\\]++"
_INVALID_JSON_TOKEN = "?"

# Python keywords and short escape sequences, mapped to their JSON equivalents.
_JSON_KEYWORDS = {"True": "true", "False": "false", "None": "null"}
_SHORT_ESCAPES = {
    "\\'": "'",
    '\\"': '\\"',
    "\\\\": "\\\\",
    "\\\n": "",
    "\\a": "\\u0007",
    "\\b": "\\b",
    "\\f": "\\f",
    "\\n": "\\n",
    "\\r": "\\r",
    "\\t": "\\t",
    "\\v": "\\u000b",
}


@takes_names
def literal_to_json(cell: Column) -> Column:
    """Convert a Python literal to compact JSON, preserving key order and number formatting.

    Tokens are converted individually, then the JSON parser validates the structure. Return null unless the cell is
    exactly one complete literal.
    """
    json_tokens = transform(regexp_extract_all(cell, lit(_TOKEN), 0), _to_json_token)
    return let(
        json_tokens,
        lambda tokens: when(is_json(array_join(tokens, " ")), array_join(tokens, "")),
    )


@takes_names
def row_to_json(header: Column, cells: Column) -> Column:
    """Convert a CSV row to a JSON object.

    Empty cells become null, list and dict literals become nested JSON, and all other cells become strings.
    """

    def format_member(key: Column, cell: Column) -> Column:
        non_string_json = when(cell == "", "null").when(
            substring(cell, 1, 1).isin("[", "{"), literal_to_json(cell)
        )
        return concat_ws(
            ":", nodes.quote(key), coalesce(non_string_json, nodes.quote(cell))
        )

    return concat(
        lit("{"), array_join(zip_with(header, cells, format_member), ","), lit("}")
    )


def _to_json_token(token: Column) -> Column:
    content = substring(token, 2, length(token) - 2)
    fragments = transform(
        regexp_extract_all(content, lit(_STRING_FRAGMENT), 0), _to_json_fragment
    )
    json_string = when(
        token.contains("\\"),
        compact(concat(lit('"'), array_join(fragments, ""), lit('"'))),
    )
    json_token = (
        when(
            token.rlike(r"""(?s)\A['"]."""), json_string.otherwise(nodes.quote(content))
        )
        .when(token.rlike(_PASSTHROUGH_TOKEN), token)
        .otherwise(_look_up(_JSON_KEYWORDS, token))
    )
    return coalesce(json_token, lit(_INVALID_JSON_TOKEN))


def _to_json_fragment(piece: Column) -> Column:
    """Convert plain text or a single escape sequence to its representation inside a JSON string."""
    code_point = (
        when(piece.rlike(r"\A\\[xuU]\p{XDigit}"), conv(substring(piece, 3, 8), 16, 10))
        .when(piece.rlike(r"\A\\[0-7]"), conv(substring(piece, 2, 3), 8, 10))
        .cast("int")
    )
    invalid_escape = when(piece.isin("\\x", "\\u", "\\U"), "\\" + _INVALID_JSON_TOKEN)
    escaped_text = regexp_extract(to_json(array(piece)), r'(?s)\["(.*)"\]', 1)
    return coalesce(
        _look_up(_SHORT_ESCAPES, piece),
        let(code_point, _unicode_escape),
        invalid_escape,
        escaped_text,
    )


def _unicode_escape(code_point: Column) -> Column:
    offset = code_point - 0x10000
    surrogates = format_string(
        "\\u%04x\\u%04x", shiftright(offset, 10) + 0xD800, offset % 0x400 + 0xDC00
    )
    return when(offset < 0, format_string("\\u%04x", code_point)).when(
        offset >= 0, surrogates
    )


def _look_up(mapping: dict[str, str], key: Column) -> Column:
    return try_element_at(
        create_map(*(lit(text) for pair in mapping.items() for text in pair)), key
    )
