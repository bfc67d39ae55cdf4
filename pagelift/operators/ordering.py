"""Running aggregates over ordered groups that may be too large for one task.

A standard window sends a whole group to one task. Here each group is split into blocks of consecutive rows. The window
runs within each block, and one summary row per block carries the running value forward to later blocks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from pagelift.operators.joins import attach
from pagelift.storage import stage


def preceding_rows_window(
    partition_cols: Sequence[str], order_cols: Sequence[str]
) -> WindowSpec:
    """Return a window over all preceding rows, excluding the current row."""
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_positions(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add a zero-based row number within each group as ``position``. Range partitioning keeps blocks evenly sized."""
    sorted_df = df.repartitionByRange(*keys, *order_cols).sortWithinPartitions(
        *keys, *order_cols
    )
    indexed_df = stage(
        sorted_df.withColumns(
            {"block": spark_partition_id(), "position": monotonically_increasing_id()}
        )
    )
    block_stats_df = indexed_df.groupBy(*keys, "block").agg(
        count("*").alias("rows"), F.min("position").alias("lowest")
    )
    preceding_count = coalesce(
        F.sum("rows").over(preceding_rows_window(keys, ["block"])), lit(0)
    )
    offsets_df = block_stats_df.select(
        *keys, "block", (preceding_count - col("lowest")).alias("shift")
    )
    numbered_df = attach(indexed_df, offsets_df, [*keys, "block"]).withColumn(
        "position", expr("position + shift")
    )
    return numbered_df.drop("block", "shift")


@dataclass(frozen=True)
class OrderedGroups:
    """Window operations on rows grouped by ``keys``, sorted by ``order`` without ties, and split by column ``block``.

    Within a group, the block column must be non-decreasing in sort order. It is null for groups that need no splitting,
    and ``block`` is None if no group does. The methods scan their input twice, so it should be cheap to read.
    """

    keys: Sequence[str]
    order: Sequence[str]
    block: str | None

    def with_sums_before(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add a column for each of ``values`` with its running sum over the group's preceding rows (0 if none)."""
        window = self._within_block()
        partial_df = df.withColumns(
            {name: F.sum(value).over(window) for name, value in values.items()}
        )
        if self.block is None:
            return partial_df.withColumns(
                {name: expr(f"coalesce({name}, 0)") for name in values}
            )

        block_totals_df = self._blocks(df).agg(
            *(F.sum(value).alias(name) for name, value in values.items())
        )
        preceding_blocks = preceding_rows_window(self.keys, [self.block])
        prefix_sums = (
            F.sum(name).over(preceding_blocks).alias(f"carried_{name}")
            for name in values
        )
        carry_df = block_totals_df.select(*self._block_keys, *prefix_sums)
        return (
            partial_df.join(carry_df, self._block_keys, "left")
            .withColumns(
                {
                    name: expr(f"coalesce({name}, 0) + coalesce(carried_{name}, 0)")
                    for name in values
                }
            )
            .drop(*(f"carried_{name}" for name in values))
        )

    def with_last_before(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add column ``name`` with the last non-null ``value`` among the group's preceding rows."""
        partial_df = df.withColumn(
            name, last(value, ignorenulls=True).over(self._within_block())
        )
        if self.block is None:
            return partial_df

        sort_key = when(isnotnull(value), struct(*self.order))
        last_values_df = self._blocks(df).agg(max_by(value, sort_key).alias(name))
        preceding_blocks = preceding_rows_window(self.keys, [self.block])
        carry_df = last_values_df.select(
            *self._block_keys,
            last(name, ignorenulls=True).over(preceding_blocks).alias("carried"),
        )
        joined_df = partial_df.join(carry_df, self._block_keys, "left")
        return joined_df.withColumn(name, coalesce(name, "carried")).drop("carried")

    @property
    def _block_keys(self) -> list[str]:
        return [*self.keys, self.block] if self.block else list(self.keys)

    def _within_block(self) -> WindowSpec:
        return preceding_rows_window(self._block_keys, self.order)

    def _blocks(self, df: DataFrame) -> GroupedData:
        return df.where(isnotnull(self.block)).groupBy(*self._block_keys)
