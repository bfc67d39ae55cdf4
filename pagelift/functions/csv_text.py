"""Column expressions for serializing and parsing CSV rows.

Spark's CSV source requires one header for all files, rejects column names that differ only in case, and rewrites line
breaks inside cells. Each export has its own header, so rows are joined and split with expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from pagelift.functions.binding import let, takes_names

# A quote is special only at the start of a cell; text after the closing quote belongs to the same cell.
# Possessive quantifiers keep the regex engine from recursing on long cells.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_OPENING_QUOTE = r'(?<![^,\n])"'
_LITERAL_QUOTE = r'(?<=[^,\n])"'
_ROW = rf'(?!\z)((?:[^"\r\n]++|{_OPENING_QUOTE}{_QUOTED_CONTENT}"?|{_LITERAL_QUOTE}|\r(?!\n))*+)(?:\r?\n)?'
_CLOSED_ROW = rf'\A(?:[^"]++|{_OPENING_QUOTE}{_QUOTED_CONTENT}"|{_LITERAL_QUOTE})*+\z'
_CELL = rf'((?:"{_QUOTED_CONTENT}")?+[^,]*+),'
_QUOTED_CELL = rf'(?s)\A"({_QUOTED_CONTENT})"(.*)'


def quote_cell(text: Column) -> Column:
    """Format a string as a CSV cell, quoting it only when necessary."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    needs_quotes = (
        text.contains(",")
        | text.contains('"')
        | text.contains("\n")
        | text.contains("\r")
    )
    return when(needs_quotes, quoted).otherwise(text)


def join_cells(cells: Column) -> Column:
    """Join cells into a CSV row without a line terminator.

    Nulls become empty cells. A single empty cell is quoted because readers skip blank lines.
    """
    return let(
        array_join(cells, ",", ""), lambda row: when(row == "", '""').otherwise(row)
    )


def split_rows(content: Column) -> Column:
    """Split CSV text into rows, dropping CRLF or LF terminators. An unclosed quote consumes the remaining input."""
    return regexp_extract_all(content, lit(_ROW), 1)


def has_unclosed_quote(row: Column) -> Column:
    """Check whether text starting at a row boundary ends inside a quoted cell."""
    return row.contains('"') & ~row.rlike(_CLOSED_ROW)


@takes_names
def split_cells(row: Column) -> Column:
    """Split a row into unquoted cells. Return null if it has an unclosed quote."""

    def unquote(cell: Column) -> Column:
        unescaped = replace(regexp_extract(cell, _QUOTED_CELL, 1), lit('""'), lit('"'))
        return when(
            cell.startswith('"'),
            concat(unescaped, regexp_extract(cell, _QUOTED_CELL, 2)),
        ).otherwise(cell)

    cells = regexp_extract_all(concat(row, lit(",")), lit(_CELL), 1)
    return when(~row.contains('"'), split(row, ",")).when(
        row.rlike(_CLOSED_ROW), transform(cells, unquote)
    )
