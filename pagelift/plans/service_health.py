"""Health metrics for the source API during extraction."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lag

from pagelift.functions.times import MICROS_PER_MINUTE, to_micros, time_bucket
from pagelift.operators.joins import attach
from pagelift.operators.walk import compute_page_stats
from pagelift.sources.tables import read_page_log, read_table
from pagelift.storage import checkpoint


def endpoint_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate request counts, failures by cause, volume and response time per entity and UTC day."""
    pages = compute_page_stats(
        read_table(spark, data_dir, "api_pages"),
        *("run_id", "entity", "status", "is_json", "elapsed_ms"),
        "date(fetched_at) AS fetch_date",
        "coalesce(octet_length(body), 0) AS body_bytes",
    )
    return (
        pages.distinct()
        .groupBy("entity", "fetch_date")
        .agg(
            expr("count(*) AS pages"),
            expr("count_if(status IS NULL) AS lost"),
            expr("count_if(status IN (401, 403)) AS denied"),
            expr("count_if(status = 429) AS throttled"),
            expr(
                "count_if(status >= 400 AND status NOT IN (401, 403, 429)) AS other_errors"
            ),
            expr("count_if(status < 400 AND NOT is_json) AS not_json"),
            expr("sum(list_length) AS elements"),
            expr("sum(body_bytes) AS body_bytes"),
            expr("avg(elapsed_ms) AS mean_elapsed_ms"),
        )
    )


def outage_episodes(
    spark: SparkSession, data_dir: str, gap_minutes: int = 10
) -> DataFrame:
    """Sessionize server errors and connection failures per entity into episodes, split at gaps over ``gap_minutes``.

    Failures in the same time bucket of that length always share an episode, so only one row per bucket is sorted.
    """
    failures = checkpoint(
        read_page_log(spark, data_dir)
        .where("status IS NULL OR status >= 500")
        .select(
            "run_id",
            "account_id",
            "entity",
            "fetched_at",
            time_bucket("fetched_at", gap_minutes).alias("period"),
        )
    )

    buckets = failures.groupBy("entity", "period").agg(
        F.min(to_micros("fetched_at")).alias("first"),
        F.max(to_micros("fetched_at")).alias("last"),
    )
    entity_window = Window.partitionBy("entity").orderBy("period")
    gap_micros = col("first") - lag("last").over(entity_window)
    episodes = buckets.withColumn(
        "starts", gap_micros > gap_minutes * MICROS_PER_MINUTE
    ).select(
        "entity", "period", count_if("starts").over(entity_window).alias("episode")
    )
    return (
        attach(failures, episodes, ["entity", "period"])
        .groupBy("entity", "episode")
        .agg(
            expr("min(fetched_at) AS first_at"),
            expr("max(fetched_at) AS last_at"),
            expr("count(*) AS failed_pages"),
            expr("count(DISTINCT run_id) AS runs"),
            expr("count(DISTINCT account_id) AS accounts"),
        )
        .drop("episode")
    )


def peak_request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each account's busiest 60-second sliding window across all its runs, with microsecond precision.

    A window starting at an offset into a clock minute contains that minute's requests, minus those before the offset,
    plus the next minute's requests before the same offset. Each minute is therefore an independent running sum, and
    no window partition holds more than two minutes of an account's requests.
    """
    requests = read_page_log(spark, data_dir).withColumn("at", to_micros("fetched_at"))
    bucketed_requests = requests.selectExpr(
        "account_id",
        "fetched_at",
        f"at % {MICROS_PER_MINUTE} AS offset",
        "int(status <=> 429) AS throttled",
        f"stack(2, at DIV {MICROS_PER_MINUTE}, 1, at DIV {MICROS_PER_MINUTE} - 1, 0) AS (minute, is_own)",
    )
    offset_counts = bucketed_requests.groupBy("account_id", "minute", "offset").agg(
        expr("sum(is_own) AS own"),
        expr("sum(1 - 2 * is_own) AS net"),
        expr("sum(throttled * is_own) AS own_throttled"),
        expr("sum(throttled * (1 - 2 * is_own)) AS net_throttled"),
        expr("min(IF(is_own = 1, fetched_at, NULL)) AS peak_start"),
    )
    minute_window = Window.partitionBy("account_id", "minute")

    def sliding_sum(count_col: str, delta_col: str) -> Column:
        return (
            F.sum(count_col).over(minute_window)
            + F.sum(delta_col).over(minute_window.orderBy("offset"))
            - col(delta_col)
        )

    window_counts = offset_counts.withColumns(
        {
            "peak_requests": sliding_sum("own", "net"),
            "throttled_in_peak": sliding_sum("own_throttled", "net_throttled"),
        }
    )
    peak = expr(
        "min_by(struct(peak_requests, peak_start, throttled_in_peak), struct(-peak_requests, peak_start))"
    )
    return (
        window_counts.where("own > 0")
        .groupBy("account_id")
        .agg(peak.alias("peak"))
        .select("account_id", "peak.*")
    )
