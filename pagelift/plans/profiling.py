"""Data profiling and schema inference for landed records, since the API declares no schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lag, length, map_keys, when

from pagelift.functions import json_nodes as nodes
from pagelift.functions.binding import with_pushdown_barrier
from pagelift.operators.headers import collect_key_occurrences, with_column_names
from pagelift.operators.paths import count_json_paths
from pagelift.operators.records import explode_members, with_fields, with_keys
from pagelift.operators.sightings import COLLECTION_KEY, POSITION_KEY
from pagelift.operators.snapshots import (
    DELIVERY_KEY,
    run_order_window,
    filter_snapshots,
)
from pagelift.sources.tables import read_distinct, read_table

_VALUE_TYPES = ("null", "string", "integer", "fraction", "boolean", "array", "object")
_MAX_DECIMAL_DIGITS = 38


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing count, counts by JSON type and maximum string length for each entity and top-level key."""
    string_length = when(
        col("kind") == "string", length(nodes.decode_string(col("node")))
    )
    key_stats = _count_value_types(
        read_distinct(spark, data_dir, "landed_records"),
        ["entity"],
        max_length=string_length,
    )
    return key_stats.select(
        "entity",
        "key_name",
        "absent",
        *(f"{kind}s" for kind in _VALUE_TYPES),
        "max_length",
    )


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest column type that fits all values of each key in a collection, without sampling."""
    integer_width = expr(
        f"""CASE WHEN kind <> 'integer' OR try_cast(node AS bigint) IS NOT NULL THEN 1
                 WHEN length(trim(LEADING '-' FROM node)) <= {_MAX_DECIMAL_DIGITS} THEN 2 ELSE 3 END"""
    )
    key_stats = _count_value_types(
        read_table(spark, data_dir, "landed_records"),
        COLLECTION_KEY,
        integer_width=integer_width,
    )
    return key_stats.selectExpr(
        *COLLECTION_KEY,
        "key_name",
        """CASE present - nulls
             WHEN 0 THEN 'void'
             WHEN booleans THEN 'boolean'
             WHEN arrays THEN 'array'
             WHEN objects THEN 'object'
             WHEN integers THEN elt(integer_width, 'bigint', 'decimal', 'string')
             WHEN integers + fractions THEN 'double'
             ELSE 'string' END AS column_type""",
        "absent + nulls > 0 AS is_nullable",
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys ``added`` or ``removed`` between consecutive snapshots, and how many records contain each."""
    records = with_fields(read_table(spark, data_dir, "landed_records")).where(
        "record_id IS NOT NULL"
    )
    key_counts = (
        records.withColumn("keys", with_pushdown_barrier(map_keys("fields")))
        .groupBy(*DELIVERY_KEY, "record_id")
        .agg(expr("max_by(keys, struct(page_no, pos)) AS keys"))
        .select(*DELIVERY_KEY, explode("keys").alias("key_name"))
        .groupBy(*DELIVERY_KEY, "key_name")
        .count()
        .groupBy(*DELIVERY_KEY)
        .agg(expr("map_from_entries(collect_list(struct(key_name, count))) AS now"))
    )
    snapshots = filter_snapshots(
        key_counts, read_table(spark, data_dir, "export_runs")
    ).withColumns(
        {
            "was": lag("now").over(run_order_window()),
            "previous_run_id": lag("run_id").over(run_order_window()),
        }
    )
    keys = snapshots.selectExpr(
        "*",
        "explode(map_zip_with(was, now, (key, old, new) -> array(old, new))) AS (key_name, n)",
    )
    return keys.where("n[0] IS NULL OR n[1] IS NULL").selectExpr(
        *COLLECTION_KEY,
        "run_id",
        "key_name",
        "previous_run_id",
        "IF(n[0] IS NULL, 'added', 'removed') AS change",
        "coalesce(n[0], n[1]) AS record_count",
    )


def safe_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each entity's keys to unique, sanitized column names. On a collision, the first key keeps ``base_name``."""
    keys = collect_key_occurrences(
        with_keys(read_table(spark, data_dir, "landed_records")),
        ["entity"],
        POSITION_KEY,
    )
    return with_column_names(keys, ["entity"], ["first"]).select(
        "entity", "key_name", "base_name", "column_name"
    )


def nested_path_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every JSON path at any depth with its types and counts, for deriving columns and child tables."""
    return count_json_paths(read_distinct(spark, data_dir, "landed_records"))


def _count_value_types(
    landed: DataFrame, group_cols: Sequence[str], **max_exprs: Column
) -> DataFrame:
    """Compute ``present``, ``absent`` and per-type counts, and the max of each of ``max_exprs``, by group and key."""
    members = explode_members(landed).withColumn("kind", nodes.kind_of("node"))
    type_counts = members.groupBy(*group_cols, "key", "kind").agg(
        expr("count(*) AS present"),
        expr("count_if(opens_record) AS opened"),
        *(F.max(value).alias(name) for name, value in max_exprs.items()),
    )
    key_stats = type_counts.groupBy(
        *group_cols, nodes.decode_string(col("key")).alias("key_name")
    ).agg(
        expr("sum(present) AS present"),
        expr("sum(opened) AS opened"),
        *(
            expr(f"sum(IF(kind = '{kind}', present, 0)) AS {kind}s")
            for kind in _VALUE_TYPES
        ),
        *(F.max(name).alias(name) for name in max_exprs),
    )
    record_count = F.sum("opened").over(Window.partitionBy(*group_cols))
    return key_stats.withColumn("absent", record_count - col("present")).where(
        "key_name IS NOT NULL"
    )
