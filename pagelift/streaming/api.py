"""Streaming jobs that read directly from the API, fetching a few pages or running one poll per micro-batch."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, greatest, lit

from pagelift.operators import extraction
from pagelift.operators.records import with_record_metadata, with_update_times
from pagelift.operators.sightings import (
    COLLECTION_KEY,
    RECORD_KEY,
    extract_observations,
    compute_high_water_marks,
)
from pagelift.operators.walk import IS_FINISHED, extract_kept_elements
from pagelift.sinks.tables import Table, publish
from pagelift.sinks.upserts import UpsertTable
from pagelift.sources.catalog import find_endpoint, read_catalog
from pagelift.sources.services import RecordedService, Service
from pagelift.sources.tables import read_table
from pagelift.storage import checkpoint, output_folder
from pagelift.streaming.runner import run_micro_batches

_COLLECTION_SCHEMA = "account_id bigint, entity string"


def stream_paged_source(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    entity: str = "activities",
    service: Service | None = None,
    first_batch_pages: int = 16,
    max_batch_pages: int = 100_000,
) -> DataFrame:
    """Stream one entity for all accounts, appending to ``elements``, so that a long extraction is resumable.

    The ``positions`` table stores each account's offset as ``next_skip``. An account completes at its first short page
    or halts at its first failure, keeping the data already fetched. Failed accounts are published to ``halted``.

    Batches grow up to ``max_batch_pages`` across all accounts, or one page per account if there are more accounts than
    that. This bounds the work lost to an interruption.
    """
    out_path = output_folder(spark, out_dir)
    service = service or RecordedService.from_tables(spark, data_dir)
    next_skip = expr("IF(ending <=> 'failed', start_page - 1, start_page) * page_size")
    initial_cursors = extraction.open_cursors(
        service, [find_endpoint(entity)]
    ).withColumn("next_skip", next_skip)
    positions = Table(spark, f"{out_path}/positions", initial_cursors.schema)
    pages = extraction.page_table(spark, f"{out_path}/pages")
    schema = "account_id bigint, skip bigint, pos int, record_id string, note string, record string"
    elements = Table(spark, f"{out_path}/elements", schema)

    def fetch_next_batch() -> bool:
        batch_id = len(positions.commits())
        cursors = extraction.settle(
            positions.read_latest() if batch_id else initial_cursors
        )
        if not extraction.has_open(cursors):
            return False
        # Skip the fetch if this batch's pages were already committed before a restart.
        if batch_id not in pages.commits():
            max_pages_per_cursor = max(
                max_batch_pages // cursors.observed["open_cursors"], 1
            )
            pages_per_cursor = min(
                extraction.wave_pages(first_batch_pages, batch_id), max_pages_per_cursor
            )
            pages.commit(
                extraction.fetch_wave(service, cursors, pages_per_cursor), batch_id
            )
        landed_pages = pages.read_latest()
        elements.commit(
            with_record_metadata(extract_kept_elements(landed_pages), note="note"),
            batch_id,
        )
        positions.commit(
            extraction.advance(cursors.rows, landed_pages).withColumn(
                "next_skip", next_skip
            ),
            batch_id,
        )
        return True

    run_micro_batches(spark, out_path, fetch_next_batch)
    failed_accounts = (
        positions.read_latest()
        .where("ending = 'failed'")
        .select("account_id", "next_skip", "error")
    )
    publish(failed_accounts, f"{out_path}/halted")
    return elements.read_all().drop("record")


def open_mirror(spark: SparkSession, out_dir: str) -> UpsertTable:
    """Open the table maintained by :func:`stream_live_change_poll`. It can be read while the stream runs."""
    schema = f"{_COLLECTION_SCHEMA}, record_id string, updated_at timestamp_ntz, record string"
    return UpsertTable(
        Table(spark, f"{out_dir}/mirror", schema), RECORD_KEY, ["updated_at"]
    )


def stream_live_change_poll(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    service: Service | None = None,
    every: str | None = None,
    cut_over: datetime | None = None,
) -> DataFrame:
    """Poll every collection for changes and upsert them into ``mirror``, which is seeded from ``target_records``.

    Each collection's ``lastUpdate`` filter is a high-water mark stored in ``filters``. It starts at the latest loaded
    record, or is omitted if there is none, and advances as polls find changes. A failed collection keeps its filter,
    is recorded in ``failures``, and is retried on the next poll.

    With a ``LiveService`` and an interval such as ``every="15 minutes"``, the job runs until a poll starts after
    ``cut_over`` (which must be timezone-aware), or indefinitely if that is unset. With neither option, it catches up
    and stops after the first poll that advances no filter. The default service replays the recording in ``data_dir``.
    """
    out_path = output_folder(spark, out_dir)
    service = service or RecordedService.from_tables(spark, data_dir)
    cursors = extraction.open_cursors(service, read_catalog(spark, data_dir)).drop(
        "filter_json"
    )
    mirror = open_mirror(spark, out_path)
    filters = Table(
        spark, f"{out_path}/filters", f"{_COLLECTION_SCHEMA}, filter_json string"
    )
    failures = Table(
        spark,
        f"{out_path}/failures",
        f"{_COLLECTION_SCHEMA}, ending string, error string",
    )

    if not filters.commits():
        target_df = with_update_times(read_table(spark, data_dir, "target_records"))
        mirror.upsert(target_df, 0)
        filters.commit(
            compute_high_water_marks(target_df, "loaded_at").withColumnRenamed(
                "next_filter", "filter_json"
            ),
            0,
        )

    def poll() -> bool:
        poll_no = len(filters.commits())
        started_at = datetime.now(UTC)
        cursors_with_filters = cursors.join(
            filters.read_latest(), list(COLLECTION_KEY), "left"
        )
        result = extraction.extract(
            service, cursors_with_filters, f"{out_path}/polls/{poll_no}"
        )
        polled_at = lit(started_at.replace(tzinfo=None).isoformat()).cast(
            "timestamp_ntz"
        )
        changes = checkpoint(
            extract_observations(result.elements()).withColumn("polled_at", polled_at)
        )
        latest_version = expr(
            "max_by(struct(updated_at, record), struct(updated_at, seq_no)) AS newest"
        )
        mirror.upsert(
            changes.groupBy(*RECORD_KEY)
            .agg(latest_version)
            .select(*RECORD_KEY, "newest.*"),
            poll_no,
        )
        failures.commit(result.cursors.rows.where(f"NOT ({IS_FINISHED})"), poll_no)
        high_water_marks = result.cursors.rows.join(
            compute_high_water_marks(changes, "polled_at"), list(COLLECTION_KEY), "left"
        )
        has_advanced = not high_water_marks.where(
            "next_filter > coalesce(filter_json, '')"
        ).isEmpty()
        filters.commit(
            high_water_marks.withColumn(
                "filter_json", greatest("filter_json", "next_filter")
            ),
            poll_no,
        )
        return started_at < cut_over if cut_over else bool(every) or has_advanced

    run_micro_batches(spark, out_path, poll, every)
    return mirror.read()
