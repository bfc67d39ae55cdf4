"""Reversibly encode user-supplied output names as partition directories that are valid on any file system.

ASCII letters, digits, space, ``.``, ``_`` and ``-`` are unchanged. Any other UTF-8 byte is escaped as ``~`` plus two
hex digits, which prevents path traversal. Long names are split across subdirectories: ``name=begin~/name_1=end``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    split,
    transform,
    translate,
    try_url_decode,
    url_encode,
    when,
)

from pagelift.functions.binding import let, takes_names

_SEGMENT_CHARS = 200
# File systems reject paths much longer than this, so longer names are replaced with ``~~`` plus their SHA-256 hash.
_MAX_CHARS = 3000


@takes_names
def folder_pieces(name: Column) -> Column:
    """Escape a name and split it into segments that each fit a directory name. All but the last end in ``~``."""
    escaped = translate(replace(url_encode(name), lit("*"), lit("%2A")), "%+", "~ ")
    digest = concat(lit("~~"), sha2(name, 256))
    safe_name = let(
        escaped, lambda text: when(length(text) <= _MAX_CHARS, text).otherwise(digest)
    )
    segments = split(
        regexp_replace(safe_name, f".{{{_SEGMENT_CHARS}}}(?=.)", "$0~/"), "/"
    )
    return when(
        name.rlike(rf"\A[\w. -]{{1,{_SEGMENT_CHARS}}}\z"), array(name)
    ).otherwise(segments)


def segment_column_name(key: str, index: int) -> str:
    """Return the partition column name for the segment at ``index``."""
    return f"{key}_{index}" if index else key


def build_partition_path(key: str, name: Column) -> Column:
    """Build the relative partition path that encodes ``name`` as the value of ``key``."""

    def format_segment(segment: Column, index: Column) -> Column:
        return concat(
            concat_ws("_", lit(key), when(index > 0, index)), lit("="), segment
        )

    return array_join(transform(folder_pieces(name), format_segment), "/")


def parse_partition_value(key: str, path: Column) -> Column:
    """Extract the innermost ``key`` partition value from a path, which may be percent-encoded like Spark file paths."""
    partition_path = regexp_extract(
        path, rf"\A(?:.*/)?{key}=([^/]*(?:/{key}_\d+=[^/]*)*)", 1
    )
    escaped = regexp_replace(partition_path, rf"~/{key}_\d+=", "")
    return let(
        escaped, lambda text: coalesce(try_url_decode(translate(text, "~", "%")), text)
    )
