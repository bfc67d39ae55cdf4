"""Audit landed pages for silent data loss or duplication caused by offset pagination."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, transform

from pagelift.functions import json_nodes as nodes
from pagelift.functions.binding import with_pushdown_barrier
from pagelift.functions.responses import has_failed, unwrap
from pagelift.operators import walk
from pagelift.operators.records import ID_KEY
from pagelift.plans.pages import RUN_KEY
from pagelift.sources.tables import read_page_log, read_table


def page_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of missing or failed pages to refetch for each run.

    Each page is assigned to the range starting after the previous successful page, so missing pages are counted
    by subtraction rather than enumerated.
    """
    pages = read_page_log(spark, data_dir).select(
        "run_id", "page_no", has_failed().alias("failed")
    )
    pages, ordering = walk.order_pages(pages, RUN_KEY)
    with_last_success = ordering.with_last_before(
        pages, "last_good", expr("IF(failed, NULL, page_no)")
    )
    page_ranges = with_last_success.groupBy(
        "run_id", expr("coalesce(last_good + 1, 0) AS first_page")
    ).agg(
        expr("max(IF(failed, page_no, page_no - 1)) AS last_page"),
        expr("count_if(failed) AS failed_pages"),
    )
    return page_ranges.where("last_page >= first_page").selectExpr(
        "run_id",
        "first_page",
        "last_page",
        "last_page - first_page + 1 - failed_pages AS absent_pages",
        "failed_pages",
    )


def silent_truncation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that ended without an error but were probably truncated.

    The ``reason`` is ``unknown_shape`` if the last response contains no list, or ``later_records`` if subsequent
    successful pages still contain elements, as happens when the server's page size limit is below ``take``.
    """
    page_stats = walk.compute_page_stats(
        read_table(spark, data_dir, "api_pages"),
        *RUN_KEY,
        "shape = 'none' AS has_no_list",
    )
    run_summaries = walk.summarize_walks(
        walk.walk_pages(page_stats, RUN_KEY),
        RUN_KEY,
        **{
            name: expr(f"max(IF(ending = 'short', {name}, NULL))")
            for name in ("take", "list_length", "has_no_list")
        },
        elements_beyond=expr("sum(IF(is_read, 0, list_length))"),
    )
    return run_summaries.where(
        "ending = 'short' AND (has_no_list OR elements_beyond > 0)"
    ).selectExpr(
        "run_id",
        "stop_page",
        "take",
        "list_length",
        "elements_beyond",
        "IF(has_no_list, 'unknown_shape', 'later_records') AS reason",
    )


def stuck_paging_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive pages that return the same ids in the same order because the offset was ignored."""
    pages = read_table(spark, data_dir, "api_pages").where(~has_failed())
    ids = transform(nodes.pluck(unwrap("body")["items"], ID_KEY), nodes.text_of)
    ids_by_page = pages.select(
        "run_id", "page_no", with_pushdown_barrier(ids).alias("ids")
    ).where("exists(ids, id -> id <> '')")
    digests = ids_by_page.selectExpr(
        "run_id",
        "page_no",
        "size(ids) AS list_length",
        "unhex(sha2(to_json(transform(ids, id -> coalesce(id, ''))), 256)) AS digest",
    )
    digests, ordering = walk.order_pages(digests, ["run_id", "digest"])
    # Gaps and islands: page number minus the running count of identical pages is constant across consecutive pages.
    page_ranges = (
        ordering.with_sums_before(digests, like_pages=lit(1))
        .groupBy(
            "run_id", "digest", "list_length", expr("page_no - like_pages AS stretch")
        )
        .agg(F.min("page_no").alias("first_page"), F.max("page_no").alias("last_page"))
    )
    return page_ranges.where("last_page > first_page").selectExpr(
        "run_id",
        "first_page",
        "last_page",
        "(last_page - first_page) * list_length AS repeated_elements",
    )
