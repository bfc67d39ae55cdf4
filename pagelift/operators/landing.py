"""Resumable ingestion of a collection of any size, where a failure repeats only a bounded number of requests.

Each task reads at most ``pages_per_task`` pages, and each batch runs at most ``num_partitions`` tasks. The former
limits what a retried task refetches, and the latter independently limits concurrent requests. Each batch is committed
before the next starts, and an interrupted run resumes after its last successful page.
"""

from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from pagelift.operators.extraction import claim_pages, page_table
from pagelift.operators.walk import (
    compute_page_stats,
    raise_if_failed,
    walk_pages,
    with_bodies,
)
from pagelift.sources.paged_json import PagedJsonReader, read_pages
from pagelift.storage import checkpoint, observed, output_folder, stage

_KEYS = ("entity",)
_PROGRESS_AGGREGATES = {
    "start_page": "max(page_no) + 1",
    "start_seq": "max(first_seq + kept)",
    "is_tabular": "bool_and(kept <= leading_objects)",
    "ending": "max(ending)",
}


class LandedCollection(NamedTuple):
    """A collection's pages up to its end or record limit, ready for ``walk.extract_kept_elements``.

    ``is_tabular`` is true if all ``record_count`` elements are JSON objects.
    """

    pages: DataFrame
    record_count: int
    is_tabular: bool


def land_collection(
    spark: SparkSession, folder: str | None = None, **options: Any
) -> LandedCollection:
    """Fetch a collection into ``folder``, or a new directory in shared storage, using the ``paged_json`` ``options``.

    Pages already in the folder are not refetched. If they came from a request with a different URL, merged parameters
    or body, page size or record limit, ``RequestMismatchError`` is raised before anything is sent. Credentials and
    partitioning may change between runs. A failed page raises ``ApiError`` after the preceding pages are committed.
    """
    reader = PagedJsonReader(
        {name: value for name, value in options.items() if value is not None}
    )
    table = page_table(spark, output_folder(spark, folder))
    if folder:
        # A folder holds a single collection, so the entity is part of the request rather than the key.
        claim_pages(
            table,
            spark.range(1)
            .toDF("account_id")
            .withColumn("request", lit(reader.request)),
        )
    progress = (
        table.read_all().selectExpr(*_PROGRESS_AGGREGATES.values()).first()
        if table.commits()
        else [None] * len(_PROGRESS_AGGREGATES)
    )
    start_page = progress[0] or 0
    start_seq = progress[1] or 0
    is_tabular = progress[2] is not False
    stop_reason = progress[3]

    while not stop_reason and min(reader.take, reader.max_records - start_seq) > 0:
        batch_options = {
            "start_page": start_page,
            "start_seq": start_seq,
            "max_records": reader.max_records,
        }
        end_page = start_page + reader.num_partitions * reader.pages_per_task
        fetched_df = stage(
            read_pages(spark, **options | batch_options, end_page=end_page)
        )
        batch_cols = {
            name: lit(value).cast("bigint") for name, value in batch_options.items()
        }
        consumed_df = walk_pages(
            compute_page_stats(fetched_df, *_KEYS).withColumns(batch_cols), _KEYS
        ).where("is_read")
        pages_df, metrics = observed(
            checkpoint,
            consumed_df,
            **{name: F.expr(expr) for name, expr in _PROGRESS_AGGREGATES.items()}
        )
        successful_df = with_bodies(
            pages_df.where("NOT failed"),
            fetched_df,
            _KEYS,
            "skip",
            "url",
            "status",
            "is_json",
        )
        table.commit(
            successful_df.selectExpr("*", "0L AS account_id", "string(NULL) AS error")
        )
        if metrics["ending"] == "failed":
            raise_if_failed(pages_df, fetched_df, _KEYS)
        start_page = metrics["start_page"]
        start_seq = metrics["start_seq"]
        stop_reason = metrics["ending"]
        is_tabular &= metrics["is_tabular"]
    return LandedCollection(
        table.read_all().drop("account_id", "error"), start_seq, is_tabular
    )
