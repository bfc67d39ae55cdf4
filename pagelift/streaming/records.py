"""Streaming jobs over incoming records and export files. The final tables do not depend on arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from pagelift.operators.contents import content_lines
from pagelift.operators.headers import collect_key_occurrences, with_ordinals
from pagelift.operators.joins import Lookup, attach
from pagelift.operators.records import with_record_metadata, with_keys
from pagelift.operators.sightings import (
    COLLECTION_KEY,
    FETCH_ORDER,
    POSITION_KEY,
    RECORD_KEY,
    VERSION_ORDER,
    get_quarantined_rows,
    reduce_to_current,
)
from pagelift.sinks.tables import Table
from pagelift.sinks.upserts import UpsertTable, commits_to_compact, live_commits
from pagelift.sources.tables import SCHEMAS, read_table
from pagelift.storage import checkpoint, output_folder
from pagelift.streaming.runner import Pace

_MIRROR_SCHEMA = (
    SCHEMAS["landed_records"] + ", record_id string, updated_at timestamp_ntz"
)
_QUARANTINE_SCHEMA = SCHEMAS["landed_records"] + ", problem string"
_FETCH_ORDER_SCHEMA = "fetched_at timestamp_ntz, run_id bigint, page_no bigint, pos int"
_NEW_KEY_SCHEMA = f"entity string, key_name string, {_FETCH_ORDER_SCHEMA}"
_HEADER_SCHEMA = f"entity string, key_name string, ordinal bigint, first struct<{_FETCH_ORDER_SCHEMA}, place int>, last struct<{_FETCH_ORDER_SCHEMA}>"
_FILE_SCHEMA = "account_id bigint, entity string, run_id bigint, file_name string, written_at timestamp_ntz"
_LINE_SCHEMA = "account_id bigint, entity string, line_no bigint, run_id bigint, record_id string, note string, record string"


def open_mirror(spark: SparkSession, out_dir: str) -> UpsertTable:
    """Open the table maintained by :func:`stream_upsert_records`. It can be read while the stream runs."""
    return UpsertTable(
        Table(spark, f"{out_dir}/mirror", _MIRROR_SCHEMA), RECORD_KEY, VERSION_ORDER
    )


def open_quarantine(spark: SparkSession, out_dir: str) -> UpsertTable:
    """Open the deduplicated table of rows rejected by :func:`stream_upsert_records`."""
    return UpsertTable(
        Table(spark, f"{out_dir}/quarantine", _QUARANTINE_SCHEMA), POSITION_KEY
    )


def stream_upsert_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Upsert the latest version of each record into ``mirror``. Rows without an ID go to ``quarantine``."""
    out_path = output_folder(spark, out_dir)
    mirror = open_mirror(spark, out_path)
    quarantine = open_quarantine(spark, out_path)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_records = checkpoint(reduce_to_current(batch_df))
        mirror.upsert(latest_records.where("problem IS NULL"), batch_id)
        quarantine.upsert(get_quarantined_rows(latest_records), batch_id)

    pace.run(pace.read(spark, data_dir, "landed_records"), out_path, upsert_batch)
    return mirror.read().select(*RECORD_KEY, "updated_at", "fetched_at", "record")


def stream_header_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain ``header`` with each entity's keys in first-fetched order, and append unseen keys to ``new_keys``.

    A late row can move a key earlier in the header, but does not append it to ``new_keys`` again.
    """
    out_path = output_folder(spark, out_dir)
    key_cols = ["entity", "key_name"]
    header = Table(spark, f"{out_path}/header", _HEADER_SCHEMA)
    new_keys = Table(spark, f"{out_path}/new_keys", _NEW_KEY_SCHEMA)

    def update_header(batch_df: DataFrame, batch_id: int) -> None:
        merged_keys = checkpoint(
            collect_key_occurrences(with_keys(batch_df), ["entity"], FETCH_ORDER)
            .unionByName(header.read_latest(batch_id), allowMissingColumns=True)
            .groupBy(*key_cols)
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                expr("count(ordinal) = 0 AS is_new"),
            )
        )
        new_keys.commit(
            merged_keys.where("is_new").select(*key_cols, "first.*"), batch_id
        )
        header.commit(with_ordinals(merged_keys, ["entity"]), batch_id)

    pace.run(pace.read(spark, data_dir, "landed_records"), out_path, update_header)
    return header.read_latest().selectExpr(
        *key_cols,
        "ordinal",
        "first.fetched_at AS first_seen_at",
        "first.run_id AS first_run_id",
        "last.fetched_at AS last_seen_at",
    )


def stream_export_folder(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Load the records of each collection's latest complete JSONL export. See :class:`LatestExports`."""
    out_path = output_folder(spark, out_dir)
    exports = LatestExports(read_table(spark, data_dir, "export_runs"), out_path)
    pace.run(
        pace.read(spark, data_dir, "export_files").where("out_format = 'jsonl'"),
        out_path,
        exports.take_in,
    )
    return exports.records().drop("record")


class LatestExports:
    """Tracks each collection's latest export file in ``newest`` and stores its records in ``lines``.

    A newer file fully replaces the previous one, even if it is empty. A non-empty file without a trailing newline was
    truncated by an interrupted write: it replaces nothing and is appended to ``torn_files``. Lines from superseded
    files are excluded from reads immediately and dropped when their commit is compacted.
    """

    def __init__(self, runs: DataFrame, out: str):
        spark = runs.sparkSession
        self._runs = runs.select("run_id", *COLLECTION_KEY)
        self._newest = UpsertTable(
            Table(spark, f"{out}/newest", _FILE_SCHEMA), COLLECTION_KEY
        )
        self._lines = Table(spark, f"{out}/lines", _LINE_SCHEMA)
        self.torn_files = Table(spark, f"{out}/torn_files", _FILE_SCHEMA)

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a batch of JSONL files, splitting and parsing only those that become a collection's latest export."""
        is_complete = r"content = '' OR endswith(content, '\n') AS is_whole"
        new_files = checkpoint(
            batch_df.selectExpr("run_id", "file_name", "written_at", is_complete).join(
                self._runs, "run_id"
            )
        )
        self.torn_files.commit(new_files.where("NOT is_whole"), batch_id)

        affected_collections = Lookup.of(new_files.select(*COLLECTION_KEY).distinct())
        current_files = self._newest.read(batch_id, affected_collections).withColumn(
            "is_held", lit(True)
        )
        candidates = (
            new_files.where("is_whole")
            .drop("is_whole")
            .withColumn("is_held", lit(False))
            .unionByName(current_files)
        )
        latest_files = candidates.groupBy(*COLLECTION_KEY).agg(
            expr("max(struct(written_at, run_id, is_held, file_name)) AS best")
        )
        file_updates = Lookup.of(
            latest_files.select(*COLLECTION_KEY, "best.*").where("NOT is_held")
        )

        files = attach(
            batch_df.select("run_id", "content"), file_updates, ["run_id"]
        ).dropDuplicates(["run_id"])
        lines = content_lines(files, [*COLLECTION_KEY, "run_id"]).withColumnRenamed(
            "line", "record"
        )
        records = (
            with_record_metadata(lines, note="note")
            .where("is_record")
            .select(*self._lines.schema.names)
        )
        if paths_to_compact := commits_to_compact(self._lines, batch_id):
            records = records.union(self._held_lines(paths_to_compact, batch_id))
        # Commit the lines first: they become visible to readers only once their file is recorded in ``newest``.
        self._lines.commit(records, batch_id)
        self._newest.upsert(file_updates.rows, batch_id)

    def records(self, before: int | None = None) -> DataFrame:
        """Return the latest exports' records with their JSON, optionally as they were before the given batch."""
        before = max(self._newest.table.commits(before), default=-1) + 1
        return self._held_lines(live_commits(self._lines, before), before)

    def _held_lines(self, paths: list[str], before: int) -> DataFrame:
        current_runs = self._newest.read(before).select("run_id")
        return attach(
            self._lines.read(paths), current_runs, ["run_id"], "left_semi"
        ).select(*self._lines.schema.names)
