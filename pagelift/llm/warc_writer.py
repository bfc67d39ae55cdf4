"""Write pages as WARC 1.1 archives, deduplicating large payloads."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    md5,
    octet_length,
    regexp_replace,
    replace,
    sha1,
    when,
    xxhash64,
)

from pagelift.llm.sparse_join import attach_sparse
from pagelift.storage import writer

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CRLF = "\r\n"


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row (``page_id``, ``url``, ``html``) to a new ``folder``, with one archive per task.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest id becomes the ``response`` and the others become ``revisit`` records with
    no payload. Null ids sort lowest. Rows that tie for the largest id are all responses and share a record id.

    The page id is stored in the ``Page-Id`` header. Null URLs are written as ``about:blank``, and line breaks and
    spaces in URLs are percent-encoded. ``captured_at`` defaults to the current time. Pages are never truncated, other
    columns are ignored regardless of name, and empty input produces no records.
    """
    payload = coalesce("html", lit(""))
    records = pages.select(
        col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        octet_length(payload).alias("size"),
        sha1(payload).alias("digest"),
        # A second hash guards against crafted SHA-1 collisions.
        xxhash64(payload).alias("checksum"),
    )
    by_payload = records.where(col("size") >= min_revisit_bytes).groupBy(
        "digest", "checksum"
    )
    originals = by_payload.agg(
        F.max("page_id").alias("original_id"), count("*").alias("copies")
    ).where("copies > 1")
    with_original_ids = attach_sparse(
        records, originals.drop("copies"), ["digest", "checksum"], "left"
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    writer(with_original_ids.select(_format_record(date))).option(
        "lineSep", 2 * _CRLF
    ).text(folder)


def _format_record(date: str) -> Column:
    """Format a WARC record, excluding the two CRLFs that terminate it."""
    is_revisit = expr("original_id IS NOT NULL AND NOT original_id <=> page_id")
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": lit("text/html; charset=utf-8"), "Content-Length": "size"},
    )
    body = when(is_revisit, "").otherwise(col("payload"))
    url = coalesce("url", lit("about:blank"))
    for character in " \r\n":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": lit(date),
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Refers-To": when(is_revisit, _record_id("original_id")),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "Page-Id": "page_id",
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header) + octet_length(body),
    }
    return concat(_format_header("WARC/1.1", fields), http_header, body)


def _format_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header as ``first_line``, the non-null fields and a terminating blank line."""
    lines = (concat(lit(f"{name}: "), value) for name, value in fields.items())
    return concat_ws(_CRLF, lit(first_line), *lines, lit(_CRLF))


def _record_id(id_column: str) -> Column:
    """Build a name-based UUID, so a revisit can derive its response's id and task retries write the same ids."""
    name_hash = md5(concat_ws(" ", id_column, "digest", "checksum"))
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
