"""Streaming jobs over landed pages, which may be out of order, late or duplicated.

No watermark is set because late pages must never be dropped. The state store holds one key per page; page bodies
are buffered in tables, never in the state store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, window
from pyspark.sql.types import StructType

from pagelift.functions.responses import has_failed
from pagelift.operators import walk
from pagelift.operators.joins import Lookup, attach
from pagelift.operators.records import with_record_metadata
from pagelift.plans.pages import RUN_KEY
from pagelift.sinks.tables import Table
from pagelift.sinks.upserts import UpsertTable
from pagelift.sources.tables import read_table
from pagelift.storage import checkpoint, output_folder
from pagelift.streaming.runner import Pace

_PAGE_KEY = ["run_id", "page_no"]
_CURSOR_SCHEMA = "run_id bigint, ending string, stop_page bigint, elements_kept bigint, last_page bigint, waiting_since bigint"
_RECORD_SCHEMA = "run_id bigint, seq_no bigint, page_no bigint, pos int, record_id string, note string, record string"
_STATUS_SCHEMA = (
    "run_id bigint, ending string, elements_kept bigint, resume_page bigint, pages_seen bigint,"
    " last_landed_at timestamp_ntz"
)
_WINDOW_SCHEMA = (
    "entity string, window_start timestamp_ntz, pages bigint, failed_pages bigint, failure_share double,"
    " late_pages bigint"
)


class IncrementalPageWalker:
    """Advances the pagination state of every run, one micro-batch at a time.

    ``cursors`` tracks each run's progress. A page beyond a gap is buffered once in ``waiting``. That table is read
    only when a batch contains the missing page, starting from the batch in which the run became blocked.
    """

    def __init__(self, runs: DataFrame, out: str, page_schema: StructType):
        spark = runs.sparkSession
        self._runs = runs
        self._waiting = Table(spark, f"{out}/waiting", page_schema)
        self.cursors = UpsertTable(
            Table(spark, f"{out}/cursors", _CURSOR_SCHEMA), RUN_KEY
        )

    def advance(
        self, batch_df: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Process a batch of pages with precomputed stats. Return the pagination result and its input pages."""
        new_pages = available_pages = checkpoint(batch_df.dropDuplicates(_PAGE_KEY))
        affected_runs = Lookup.of(new_pages.select("run_id").distinct())
        gap_pages = new_pages.selectExpr(
            "run_id", "page_no AS stop_page", "true AS closes_gap"
        )
        open_cursors = Lookup.of(
            attach(
                self._runs.select("run_id", "max_records"),
                affected_runs,
                RUN_KEY,
                "left_semi",
            )
            .join(self.cursors.read(batch_id, affected_runs), "run_id", "left")
            .where("coalesce(ending, 'missing') = 'missing'")
            .fillna(0, ["stop_page", "elements_kept"])
            .join(gap_pages, ["run_id", "stop_page"], "left"),
            read_since=expr("min(IF(closes_gap, waiting_since, NULL))"),
        )
        if (min_batch_id := open_cursors.observed["read_since"]) is not None:
            paths = [
                path
                for commit_id, path in self._waiting.commits(batch_id).items()
                if commit_id >= min_batch_id
            ]
            buffered_pages = attach(
                self._waiting.read(paths).drop("commit"),
                open_cursors.where("closes_gap"),
                RUN_KEY,
                "left_semi",
            )
            available_pages = checkpoint(new_pages.unionByName(buffered_pages))

        settings = open_cursors.select(
            "* EXCEPT (ending)", "stop_page AS start_page", "elements_kept AS start_seq"
        )
        walked_pages = walk.walk_pages(
            available_pages.select("run_id", *walk.PAGE_STATS_COLUMNS),
            RUN_KEY,
            settings,
        )
        run_summaries = walk.summarize_walks(
            walked_pages,
            RUN_KEY,
            last_page=expr("max(greatest(last_page, page_no))"),
            waiting_since=F.max("waiting_since"),
        )
        waiting_since = f"IF(ending = 'missing' AND last_page > stop_page, coalesce(waiting_since, {batch_id}), NULL)"
        updated_cursors = Lookup.of(
            run_summaries.withColumn("waiting_since", expr(waiting_since))
        )
        self.cursors.upsert(updated_cursors.rows, batch_id)
        gaps = updated_cursors.where("ending = 'missing'").select("run_id", "stop_page")
        self._waiting.commit(
            attach(new_pages, gaps, RUN_KEY).where("page_no > stop_page"), batch_id
        )
        return walked_pages, available_pages


def stream_pages_to_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Number each page's elements and append them to ``records`` once all earlier pages of its run have arrived."""
    out_path = output_folder(spark, out_dir)
    pages = walk.compute_page_stats(
        pace.read(spark, data_dir, "api_pages"), "run_id", "body"
    )
    walker = IncrementalPageWalker(
        read_table(spark, data_dir, "export_runs"), out_path, pages.schema
    )
    records = Table(spark, f"{out_path}/records", _RECORD_SCHEMA)

    def append_records(batch_df: DataFrame, batch_id: int) -> None:
        walked_pages, available_pages = walker.advance(batch_df, batch_id)
        records.commit(
            with_record_metadata(
                walk.extract_kept_elements(
                    walk.with_bodies(walked_pages, available_pages, RUN_KEY)
                ),
                note="note",
            ),
            batch_id,
        )

    pace.run(pages, out_path, append_records)
    return records.read_all().drop("record")


def open_status(spark: SparkSession, out_dir: str) -> UpsertTable:
    """Open the table maintained by :func:`stream_run_progress`. It can be read while the stream runs."""
    return UpsertTable(Table(spark, f"{out_dir}/status", _STATUS_SCHEMA), RUN_KEY)


def stream_run_progress(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain the ``status`` table with each run's current outcome and the page to resume from."""
    out_path = output_folder(spark, out_dir)
    pages = walk.compute_page_stats(
        pace.read(spark, data_dir, "api_pages"), "run_id", "landed_at"
    ).dropDuplicates(_PAGE_KEY)
    walker = IncrementalPageWalker(
        read_table(spark, data_dir, "export_runs"), out_path, pages.schema
    )
    status = open_status(spark, out_path)

    def update_status(batch_df: DataFrame, batch_id: int) -> None:
        new_pages = checkpoint(batch_df)
        walker.advance(new_pages, batch_id)
        run_stats = new_pages.groupBy("run_id").agg(
            count("*").alias("arrived"), F.max("landed_at").alias("landed_at")
        )
        affected_runs = Lookup.of(run_stats)
        status_updates = (
            affected_runs.rows.join(
                walker.cursors.read(batch_id + 1, affected_runs), "run_id"
            )
            .join(
                status.read(batch_id, affected_runs).select(
                    "run_id", "pages_seen", "last_landed_at"
                ),
                "run_id",
                "left",
            )
            .selectExpr(
                "run_id",
                "ending",
                "elements_kept",
                f"IF({walk.IS_FINISHED}, NULL, stop_page) AS resume_page",
                "coalesce(pages_seen, 0) + arrived AS pages_seen",
                "greatest(last_landed_at, landed_at) AS last_landed_at",
            )
        )
        status.upsert(status_updates, batch_id)

    pace.run(pages, out_path, update_status)
    return status.read()


def open_windows(spark: SparkSession, out_dir: str) -> UpsertTable:
    """Open the table maintained by :func:`stream_failure_windows`. It can be read while the stream runs."""
    return UpsertTable(
        Table(spark, f"{out_dir}/windows", _WINDOW_SCHEMA), ["entity", "window_start"]
    )


def stream_failure_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain ``windows`` with the page failure rate per entity, over 1-hour windows sliding every 15 minutes.

    ``late_pages`` counts pages landed over ten minutes after being fetched. They stay in their event-time windows.
    """
    out_path = output_folder(spark, out_dir)
    is_late = expr("landed_at > fetched_at + INTERVAL 10 MINUTES AS is_late")
    counts = (
        pace.read(spark, data_dir, "api_pages")
        .select(
            *_PAGE_KEY, "entity", "fetched_at", has_failed().alias("failed"), is_late
        )
        .dropDuplicates(_PAGE_KEY)
        .groupBy(
            "entity",
            window("fetched_at", "1 hour", "15 minutes")["start"].alias("window_start"),
        )
        .agg(
            expr("count(*) AS pages"),
            expr("count_if(failed) AS failed_pages"),
            expr("count_if(failed) / count(*) AS failure_share"),
            expr("count_if(is_late) AS late_pages"),
        )
    )
    windows = open_windows(spark, out_path)
    # The checkpoint forces evaluation even of a replayed batch, which Spark requires to commit its state.
    pace.run(
        counts,
        out_path,
        lambda df, batch_id: windows.upsert(checkpoint(df), batch_id),
        mode="update",
    )
    return windows.read()
