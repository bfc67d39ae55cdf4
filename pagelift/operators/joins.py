"""Many-to-one joins that keep partitions balanced when join keys are skewed."""

import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, IntegralType, StringType

from pagelift.storage import Saver, checkpoint, observed, stage

BROADCAST_BYTES = 32 * 2**20
HOT_GROUP_ROWS = 100_000
# Caps the list of hot groups, which is broadcast. Any omitted group holds less than 1/10,000 of the rows.
MAX_HOT_GROUPS = 10_000
TASK_BYTES = 64 * 2**20
_SALTS_PER_TASK = 16


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table of known size, for joining to larger tables."""

    rows: DataFrame
    size_bytes: int
    observed: dict[str, Any]

    @classmethod
    def of(
        cls, rows: DataFrame, save: Saver = checkpoint, **aggregates: Column
    ) -> "Lookup":
        """Materialize ``rows``, computing their estimated size and any extra ``aggregates`` in the same pass."""
        materialized_df, metrics = observed(
            save, rows, size_bytes=F.sum(_estimate_row_bytes(rows)), **aggregates
        )
        return cls(materialized_df, metrics["size_bytes"] or 0, metrics)

    def shrink(self, transform: Callable[[DataFrame], DataFrame]) -> "Lookup":
        """Apply ``transform``, which must not grow the table, so that ``size_bytes`` remains an upper bound."""
        return replace(self, rows=transform(self.rows))

    def select(self, *columns: str) -> "Lookup":
        """Select or rename columns (``"a AS b"``)."""
        return self.shrink(lambda rows: rows.selectExpr(*columns))

    def where(self, condition: Column | str) -> "Lookup":
        """Filter rows by ``condition``."""
        return self.shrink(lambda rows: rows.where(condition))


def attach(
    rows: DataFrame, facts: DataFrame | Lookup, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to the lookup table ``facts``, which has one or very few rows per join key.

    Supports inner, left, left_semi and left_anti joins. Small lookup tables are broadcast, and larger ones use
    :func:`salted_shuffle_join`.
    """
    lookup = facts if isinstance(facts, Lookup) else Lookup.of(facts)
    if lookup.size_bytes <= BROADCAST_BYTES:
        return rows.join(broadcast(lookup.rows), list(keys), how)
    return salted_shuffle_join(rows, lookup.rows, keys, how)


def salted_shuffle_join(
    rows: DataFrame, facts: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like :func:`attach` when ``facts`` is known to be large, without materializing and measuring it first.

    Each hot key in ``rows`` is salted in proportion to its row count, and ``facts`` is replicated only for those keys.
    Finding hot keys takes an extra scan, so ``rows`` is staged first if its plan includes a shuffle or Python code.
    """
    keys = list(keys)
    if _is_expensive_to_recompute(rows):
        rows = stage(rows)
    hot_groups_df = find_hot_groups(rows, keys, HOT_GROUP_ROWS)
    if hot_groups_df is None:
        return rows.join(facts, keys, how)

    max_salts = _SALTS_PER_TASK * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_salts = expr(
        f"least(ceil(coalesce(group_rows, 1) / {HOT_GROUP_ROWS}), {max_salts})"
    )
    # The salt is deterministic because a retried task must send each row to the same partition. The input partition
    # id is as stable as the row itself, and spreads out exact duplicates.
    integer_cols = (
        field.name for field in rows.schema if isinstance(field.dataType, IntegralType)
    )
    salt = pmod(xxhash64(spark_partition_id(), *integer_cols), num_salts)
    salted_df = with_group_rows(rows, keys, hot_groups_df).withColumn("salt", salt)
    replicated_df = with_group_rows(facts, keys, hot_groups_df).withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("group_rows")
        .join(replicated_df.drop("group_rows"), [*keys, "salt"], how)
        .drop("salt")
    )


def find_hot_groups(
    rows: DataFrame, keys: Sequence[str], min_rows: int
) -> DataFrame | None:
    """Return the largest groups exceeding ``min_rows`` as ``(group_hash, group_rows)``, or None if there are none.

    Hashing the keys gives fixed-width rows and lets null keys be treated like any other group.
    """
    counts_df = rows.groupBy(xxhash64(*keys).alias("group_hash")).agg(
        count("*").alias("group_rows")
    )
    largest_df = (
        counts_df.where(f"group_rows > {min_rows}")
        .orderBy(desc("group_rows"))
        .limit(MAX_HOT_GROUPS)
    )
    hot_groups_df, metrics = observed(checkpoint, largest_df, groups=count("*"))
    return hot_groups_df if metrics["groups"] else None


def with_group_rows(
    rows: DataFrame, keys: Sequence[str], hot_groups_df: DataFrame
) -> DataFrame:
    """Add the ``group_rows`` count from :func:`find_hot_groups`; it is null for rows outside the hot groups."""
    hashed_df = rows.withColumn("group_hash", xxhash64(*keys))
    return hashed_df.join(broadcast(hot_groups_df), "group_hash", "left").drop(
        "group_hash"
    )


def estimate_sort_partitions(rows: DataFrame) -> int:
    """Scan ``rows`` and return a partition count that gives about ``TASK_BYTES`` each, with at least one per core.

    Spark sizes shuffle partitions by compressed bytes and caps their number at the session's setting. But a sort holds
    its rows uncompressed, and repetitive strings compress very well.
    """
    size_bytes = rows.agg(F.sum(_estimate_row_bytes(rows))).first()[0] or 0
    return max(
        math.ceil(size_bytes / TASK_BYTES),
        rows.sparkSession.sparkContext.defaultParallelism,
    )


def _is_expensive_to_recompute(rows: DataFrame) -> bool:
    return bool(
        re.search(
            r"\bExchange |EvalPython|InArrow",
            rows._jdf.queryExecution().executedPlan().toString(),
        )
    )


def _estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate a row's size in a join hash table, erring on the high side."""
    size_exprs = [f"{32 + 16 * len(rows.columns)}L"]
    for field in rows.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif not isinstance(field.dataType, AtomicType):
            size_exprs.append(f"4L * coalesce(octet_length(string(`{field.name}`)), 0)")
    return expr(" + ".join(size_exprs))
