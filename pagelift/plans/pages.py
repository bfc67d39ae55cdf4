"""Extract records from landed pages: unwrap responses, detect the end of data, apply limits and check for failures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, size

from pagelift.functions import json_nodes as nodes
from pagelift.functions.responses import has_failed
from pagelift.operators import walk
from pagelift.operators.joins import attach
from pagelift.operators.records import with_record_metadata, with_fields
from pagelift.sources.tables import read_distinct, read_table

RUN_KEY = ("run_id",)


def walk_runs(pages: DataFrame, runs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Traverse the pages of the given runs, applying each run's ``max_records``. Response bodies are dropped."""
    return walk.walk_pages(
        walk.compute_page_stats(pages, *RUN_KEY, *passthrough_cols),
        RUN_KEY,
        runs.select("run_id", "max_records"),
    )


def envelope_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the envelope shape, element count and object count of every landed page, including failed pages."""
    page_stats = walk.with_page_items(read_table(spark, data_dir, "api_pages")).select(
        "run_id",
        "page_no",
        "shape",
        size("items").alias("list_length"),
        size(F.filter("items", nodes.is_object)).alias("object_count"),
    )
    return page_stats.distinct()


def page_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode successful pages into one row per list element, preserving the server's order and duplicates."""
    elements = walk.flatten(
        read_distinct(spark, data_dir, "api_pages").where(~has_failed())
    )
    return with_fields(elements).selectExpr(
        *("run_id", "page_no", "pos", "account_id", "entity", "record_id"),
        "fields['note'] AS note",
        "array_size(map_keys(fields)) AS key_count",
        "record",
    )


def end_of_data_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where each run's data ends, ignoring record limits, and count the pages and failures after that point."""
    traversed = walk.walk_pages(
        walk.compute_page_stats(read_table(spark, data_dir, "api_pages"), *RUN_KEY),
        RUN_KEY,
    )
    run_summaries = walk.summarize_walks(
        traversed,
        RUN_KEY,
        pages_ignored=expr("count_if(NOT is_read)"),
        failures_ignored=expr("count_if(NOT is_read AND failed)"),
    )
    return run_summaries.select(
        "run_id",
        "stop_page",
        "ending",
        "elements_kept",
        "pages_ignored",
        "failures_ignored",
    )


def record_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly the first ``max_records`` elements of each capped run, even with uneven or oversized pages."""
    limits = (
        read_table(spark, data_dir, "export_runs")
        .where("max_records > 0")
        .select("run_id", "max_records")
    )
    pages = attach(read_table(spark, data_dir, "api_pages"), limits, RUN_KEY)
    traversed = walk.walk_pages(
        walk.compute_page_stats(pages, *RUN_KEY, "max_records"), RUN_KEY
    )
    elements = walk.extract_kept_elements(walk.with_bodies(traversed, pages, RUN_KEY))
    return with_record_metadata(elements).select(
        "run_id", "seq_no", "page_no", "pos", "record_id"
    )


def failed_page_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run that must abort and its failed page. Ignores failures past the end of data or record limit."""
    pages = read_table(spark, data_dir, "api_pages")
    return walk.get_failed_pages(
        walk_runs(pages, read_table(spark, data_dir, "export_runs")), pages, RUN_KEY
    )


def abort_if_failed(spark: SparkSession, data_dir: str, run_id: int) -> None:
    """Raise ``ApiError`` with the status, URL and truncated response body if the given run must abort."""
    run_filter = col("run_id") == run_id
    pages = read_table(spark, data_dir, "api_pages").where(run_filter)
    walk.raise_if_failed(
        walk_runs(pages, read_table(spark, data_dir, "export_runs").where(run_filter)),
        pages,
        RUN_KEY,
    )
