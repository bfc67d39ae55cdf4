"""Helpers for the operators' document schema: an integer ``doc_id`` and a ``text``, both nullable and non-unique."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from pagelift.llm.batches import columns_except

#: Key for joining results back to their documents. Never null, and equal only for rows with the same id and text.
DOCUMENT_KEY = ["id_key", "text_key"]


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def key_columns() -> list[Column]:
    """Return the column expressions that compute :data:`DOCUMENT_KEY`."""
    return [
        coalesce(col("doc_id").cast("long"), lit(0)).alias("id_key"),
        xxhash64(isnull("doc_id"), "text").alias("text_key"),
    ]


def pack_documents(docs: DataFrame, *excluded_columns: str) -> DataFrame:
    """Select :data:`DOCUMENT_KEY` and a ``document`` struct of all columns except ``excluded_columns``.

    Nesting the input columns prevents name collisions with intermediate columns.
    """
    return docs.select(
        *key_columns(),
        struct(*columns_except(docs, excluded_columns)).alias("document")
    )
