"""Infer the header of a set of records: the union of their top-level keys in first-seen order.

When records use ids or dates as keys, the header grows with the data. Headers are therefore stored as one row per key,
and are only collected into an array once they are known to be narrow.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    concat_ws,
    count,
    expr,
    lit,
    posexplode,
    regexp_replace,
    row_number,
    struct,
    when,
)

from pagelift.functions.scalars import lower_ascii
from pagelift.operators.joins import Lookup, attach
from pagelift.operators.ordering import with_positions
from pagelift.storage import checkpoint, observed, stage

#: A header is *wide* if its line would exceed this many bytes.
NARROW_BYTES = 2**16

_LINE_BYTES = "sum(octet_length(key_name) + 1)"


class Headers(NamedTuple):
    """The headers of all groups with at least one key.

    ``by_group`` holds each group's ``width``, and its ``header`` as an array unless it is wide. ``wide_columns`` holds
    one row with ``key_name`` and ``ordinal`` per key of a wide header, and is None if no header is wide.
    """

    by_group: Lookup
    wide_columns: Lookup | None


def collect_key_occurrences(
    records: DataFrame, groups: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first and last occurrence of each ``key_name`` per group, for records with a ``keys`` column.

    ``first`` holds the ``order`` columns of the first record with the key, and the key's index in it as ``place``.
    ``last`` holds the ``order`` columns of the last such record. There are few distinct key layouts, so records are
    aggregated by layout before the keys are exploded.
    """
    sort_key = struct(*order)
    layouts_df = records.groupBy(*groups, "keys").agg(
        F.min(sort_key).alias("first"), F.max(sort_key).alias("last")
    )
    keys_df = layouts_df.select(
        *groups, "first.*", "last", posexplode("keys").alias("place", "key_name")
    )
    return keys_df.groupBy(*groups, "key_name").agg(
        F.min(struct(*order, "place")).alias("first"), F.max("last").alias("last")
    )


def with_ordinals(occurrences_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Add a zero-based ``ordinal`` to each group's keys in first-seen order. Wide headers are split across tasks."""
    narrow_df, wide_df = _split_by_header_width(occurrences_df, groups)
    rank = row_number().over(Window.partitionBy(*groups).orderBy("first"))
    numbered_df = narrow_df.withColumn("ordinal", rank.cast("bigint") - 1)
    return (
        numbered_df
        if wide_df is None
        else numbered_df.unionByName(_with_ordinals_by_block(wide_df, groups))
    )


def with_column_names(
    keys_df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column | str],
    reserved: Sequence[str] = (),
) -> DataFrame:
    """Add a sanitized ``base_name`` for each ``key_name``, and a ``column_name`` that is unique within its group.

    Keys that differ only in case or punctuation share a base name. The first by ``order`` keeps it, unless it is
    ``reserved``. The others are suffixed with ``__2``, ``__3`` and so on, which cannot collide because no base name
    contains consecutive underscores.
    """
    sanitized = btrim(
        regexp_replace(lower_ascii(col("key_name")), "[^a-z0-9]+", "_"), lit("_")
    )
    named_df = keys_df.withColumn(
        "base_name", regexp_replace(sanitized, r"\A(?![a-z])", "c_")
    )
    is_reserved = col("base_name").isin(list(reserved))
    rank = row_number().over(
        Window.partitionBy(*groups, "base_name").orderBy(*order)
    ) + is_reserved.cast("int")
    return named_df.withColumn(
        "column_name", concat_ws("__", "base_name", when(rank > 1, rank))
    )


def headers(records: DataFrame, groups: Sequence[str], order: Sequence[str]) -> Headers:
    """Infer the headers of records with a ``keys`` column. Their count is in ``by_group.observed["headers"]``."""
    narrow_df, wide_df = _split_by_header_width(
        collect_key_occurrences(records, groups, order).drop("last"), groups
    )
    width = count("*").alias("width")
    header = expr(
        "sort_array(collect_list(struct(first, key_name))).key_name AS header"
    )
    headers_df = narrow_df.groupBy(*groups).agg(width, header)
    wide_columns = None
    if wide_df is not None:
        wide_columns = Lookup.of(
            _with_ordinals_by_block(wide_df, groups).drop("first"), stage
        )
        headers_df = headers_df.unionByName(
            wide_columns.rows.groupBy(*groups).agg(width), allowMissingColumns=True
        )
    return Headers(
        Lookup.of(
            headers_df,
            headers=count("*"),
            columns=F.sum("width"),
            widest=F.max("width"),
        ),
        wide_columns,
    )


def _split_by_header_width(
    occurrences_df: DataFrame, groups: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Checkpoint the input and split it into narrow-header rows and wide-header rows (None if there are none)."""
    checkpointed_df, metrics = observed(
        checkpoint, occurrences_df, all_lines=expr(_LINE_BYTES)
    )
    if (metrics["all_lines"] or 0) > NARROW_BYTES:
        sizes_df = checkpointed_df.groupBy(*groups).agg(
            expr(f"{_LINE_BYTES} > {NARROW_BYTES} AS is_wide")
        )
        wide_groups = Lookup.of(sizes_df.where("is_wide").select(*groups))
        if wide_groups.size_bytes:
            return attach(checkpointed_df, wide_groups, groups, "left_anti"), attach(
                checkpointed_df, wide_groups, groups, "left_semi"
            )
    return checkpointed_df, None


def _with_ordinals_by_block(
    occurrences_df: DataFrame, groups: Sequence[str]
) -> DataFrame:
    return with_positions(occurrences_df, groups, ["first"]).withColumnRenamed(
        "position", "ordinal"
    )
