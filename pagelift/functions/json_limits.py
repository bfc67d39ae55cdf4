"""Fallback parsing for the rare JSON inputs that exceed the limits of Spark's built-in parser.

``from_json`` cannot return a value nested beyond 1,000 levels, rejects keys over 50,000 characters, and converts
``1e999`` to a string. However, it can skip a value of any depth, and strings can hold arbitrary content. The input is
therefore rewritten separately for each operation: validating syntax, normalizing scalars, and finding child boundaries.
Each step is a single pass in the JVM, so the run time is linear in the input length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    call_function,
    concat,
    expr,
    from_json,
    get,
    isnull,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    to_json,
    transform,
    when,
)

from pagelift.functions.binding import let
from pagelift.functions.maps import map_with_last_values

#: Matches any input with a number that overflows a double. False positives are possible.
MAY_OVERFLOW = r"\d[eE]\+?\d{3}|\d{200}"
#: Matches any input that may overflow, or that has enough characters or brackets to exceed the parser's limits.
MAY_EXCEED_PARSER = rf"(?s)\A.{{24000}}|\A(?:[^\[{{]*+.){{990}}+|{MAY_OVERFLOW}"

#: The parser recovers from some syntax errors, in which case this field is the only indication of the error.
CORRUPT_RECORD_COLUMN = "damage"
STRICT_OPTIONS = {
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}
_UNLIMITED_DEPTH_OPTIONS = STRICT_OPTIONS | {"maxNestingDepth": str(2**31 - 1)}

_STRING_START = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?\d[-+.\deE]*+"
_HUGE_NUMBER_PREFIX = rf"[-.\d]*?(?:{MAY_OVERFLOW})"

# Maps each token (a bracket, or the text between two brackets) to JSON that records only its index and nesting.
_OUTLINE = """(piece, number) -> CASE
    WHEN piece IN ('[', '{') THEN concat('{"first":', number, ',"parts":[')
    WHEN piece IN (']', '}') THEN concat('null],"last":', number, '},')
    ELSE concat('{"first":', number, '},') END"""
_OUTER_PARTS = "parts array<struct<first int, last int>>, last int"


def children(text: Column) -> Column:
    """Return an array's elements, or an object's alternating keys and values, formatted as by ``from_json``.

    Return null for invalid JSON.
    """
    flattened = _quote_nested_values(_normalize_json(text))
    comma_separated = regexp_replace(flattened, rf'\G((?:{_STRING}|[^":]++)*+):', "$1,")
    skip_pattern = rf'(?:{_STRING}|[^-"\d]++|(?!{_HUGE_NUMBER_PREFIX}){_NUMBER})*+'
    quoted = regexp_replace(
        comma_separated, rf"\G({skip_pattern})({_NUMBER})", '$1"$2"'
    )
    return when(
        _is_well_formed(text),
        from_json(_wrap_text("[", quoted, "]"), "array<string>", STRICT_OPTIONS),
    )


def members(text: Column) -> Column:
    """Return an object's :func:`children` as a map. A duplicate key keeps its first position and its last value."""

    def to_map(elements: Column) -> Column:
        keys, values = (
            call_function("filter", elements, expr(f"(child, n) -> n % 2 = {parity}"))
            for parity in (0, 1)
        )
        return map_with_last_values(keys, values)

    return let(children(text), to_map)


def _is_well_formed(text: Column) -> Column:
    """Check syntax by having the parser skip the input. Valid strings are emptied; invalid ones are left to fail."""
    stripped = regexp_replace(text, rf'{_STRING_START}("|(?s:.*))', '"$1')
    parsed = from_json(
        _wrap_text('{"":[', stripped, '],"end":true}'),
        f"end boolean, {CORRUPT_RECORD_COLUMN} string",
        _UNLIMITED_DEPTH_OPTIONS,
    )
    return parsed == expr("struct(true, string(NULL))")


def _normalize_json(text: Column) -> Column:
    """Minify well-formed JSON and normalize its strings and numbers to the parser's output format.

    They are parsed as one flat array, with the text between them encoded as strings. A sentinel 0 marks the end.
    """
    minified = concat(
        regexp_replace(text, rf'\G((?:{_STRING}|[^"\s]++)*+)\s++', "$1"), lit("0")
    )
    separator_pattern = rf'(?:[^-"\d]++|(?={_HUGE_NUMBER_PREFIX}){_NUMBER})*+'
    flattened = regexp_replace(
        minified, rf"\G({separator_pattern})({_STRING}|{_NUMBER})", '"$1",$2,'
    )
    normalized = get(
        from_json(_wrap_text("[[", flattened, "0]]"), "array<string>", STRICT_OPTIONS),
        0,
    )
    return regexp_replace(
        normalized, rf'\G."([^"]*+)",(?:0,0\]|({_STRING}|{_NUMBER}))', "$1$2"
    )


def _quote_nested_values(text: Column) -> Column:
    """Strip the outer brackets and encode nested arrays and objects as strings. Return null on trailing content."""

    def rewrite(tokens: Column) -> Column:
        def render_span(span: Column) -> Column:
            nested = array_join(
                transform(sequence(span["first"], span["last"]), lambda i: tokens[i]),
                "",
            )
            quoted = btrim(to_json(array(nested)), lit("[]"))
            return when(isnull(span["last"]), tokens[span["first"]]).otherwise(quoted)

        def render_children(root: Column) -> Column:
            return when(
                root["last"] == size(tokens) - 1,
                array_join(transform(root["parts"], render_span), ""),
            )

        outline = array_join(call_function("transform", tokens, expr(_OUTLINE)), "")
        return let(
            from_json(outline, _OUTER_PARTS, _UNLIMITED_DEPTH_OPTIONS), render_children
        )

    return let(
        regexp_extract_all(text, lit(rf'[\[\]{{}}]|(?:{_STRING}|[^"\[\]{{}}]++)++'), 0),
        rewrite,
    )


def _wrap_text(prefix: str, text: Column, suffix: str) -> Column:
    return concat(lit(prefix), text, lit(suffix))
