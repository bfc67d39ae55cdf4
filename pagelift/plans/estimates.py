"""Approximate statistics from mergeable sketches. Each task shuffles one sketch per group, regardless of input size."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    xxhash64,
)

from pagelift.functions import json_text
from pagelift.functions.responses import has_failed
from pagelift.operators.sightings import extract_observations
from pagelift.sources.tables import read_distinct, read_page_log, read_table

# 2**14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The count error is at most 3.5/1024 of a key's values, well within the 0.5% margin around the threshold.
_MAX_TRACKED_VALUES = 750
_FREQUENCY_THRESHOLD = 0.045
# The rank error is at most 1/10,000 of the group size.
_RANK_ACCURACY = 10_000


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values per entity and key, to distinguish identifiers from categorical fields."""
    values = _non_null_values(read_table(spark, data_dir, "landed_records"))
    distinct_values = hll_sketch_estimate(_hll_sketch("value_text")).alias(
        "distinct_values"
    )
    return values.groupBy("entity", "key_name").agg(distinct_values)


def approx_extraction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and cumulative number of distinct records extracted per entity."""
    observations = extract_observations(read_table(spark, data_dir, "landed_records"))
    daily_sketches = observations.groupBy(
        "entity", expr("date(fetched_at) AS fetch_date")
    ).agg(_hll_sketch("account_id", "record_id").alias("sketch"))
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("entity").orderBy("fetch_date")
    )
    return daily_sketches.select(
        "entity",
        "fetch_date",
        hll_sketch_estimate("sketch").alias("records_that_day"),
        hll_sketch_estimate(cumulative_sketch).alias("records_so_far"),
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent values of each key, such as statuses and placeholders.

    Values in at least 5% of the key's ``filled_records`` are always included, and values in under 4% never are.
    """
    values = _non_null_values(read_distinct(spark, data_dir, "landed_records"))
    top_values = values.groupBy("entity", "key_name").agg(
        expr(f"approx_top_k(value_text, 25, {_MAX_TRACKED_VALUES}) AS top"),
        count("*").alias("filled_records"),
    )
    candidates = top_values.selectExpr(
        "entity",
        "key_name",
        "inline(top) AS (value_text, occurrences)",
        "filled_records",
    )
    return candidates.where(f"occurrences >= {_FREQUENCY_THRESHOLD} * filled_records")


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 latency of successful pages per entity and page size, for tuning timeouts."""
    timed_pages = read_page_log(spark, data_dir).where(
        ~has_failed() & isnotnull("elapsed_ms")
    )
    quantiles = timed_pages.groupBy("entity", "take").agg(
        count("*").alias("pages"),
        percentile_approx("elapsed_ms", [0.5, 0.95, 0.99], _RANK_ACCURACY).alias("ms"),
    )
    return quantiles.selectExpr(
        "entity",
        "take",
        "pages",
        "ms[0] AS p50_ms",
        "ms[1] AS p95_ms",
        "ms[2] AS p99_ms",
    )


def _non_null_values(landed: DataFrame) -> DataFrame:
    values = landed.select(
        "entity", explode(json_text.fields("record")).alias("key_name", "value_text")
    )
    return values.where("value_text IS NOT NULL")


def _hll_sketch(*columns: str) -> Column:
    # Hash first, because the sketch accepts only one column and ignores empty strings.
    return hll_sketch_agg(xxhash64(*columns), _HLL_LG_CONFIG_K)
