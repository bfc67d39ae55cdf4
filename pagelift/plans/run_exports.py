"""Jobs that build requested exports from landed API pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    lit,
    min_by,
    struct,
    when,
)

from pagelift.functions import requests
from pagelift.functions.responses import has_failed
from pagelift.operators import walk
from pagelift.operators.joins import Lookup, attach
from pagelift.operators.records import with_record_metadata
from pagelift.plans.pages import RUN_KEY, walk_runs
from pagelift.sinks.exports import ExportFolder
from pagelift.sinks.plain_files import merge_part_files
from pagelift.sinks.tables import publish
from pagelift.sources.files import read_lines
from pagelift.sources.tables import read_table
from pagelift.storage import checkpoint, output_folder, qualify_path, stage

# Maximum length of a file or directory name on common file systems.
_MAX_NAME_BYTES = 255


def export_requested_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each run that has pages to ``exports/name=<output name>/run_id=<id>``, using its record limit and format.

    Returns each run's ``outcome`` (``exported``, ``bad_format``, ``missing``, ``failed`` or ``not_tabular``) and
    counts. The published ``report`` adds the export's ``path`` or the page that failed. Only ``exported`` runs write
    output.
    """
    output_root = output_folder(spark, out_dir)
    pages, pagination, runs = _evaluate_runs(spark, data_dir)
    folder = ExportFolder(f"{output_root}/exports", ["name", "run_id"])
    write_stats = _write_runs(
        folder, runs.where("outcome = 'exported'"), pagination, pages
    )
    report = (
        runs.rows.select("run_id", "out_format", "output_name", "outcome")
        .join(write_stats.drop("name"), "run_id", "left")
        .join(walk.get_failed_pages(pagination, pages, RUN_KEY), "run_id", "left")
    )
    columns = (
        "run_id",
        "out_format",
        "output_name",
        "outcome",
        "record_count",
        "column_count",
    )
    return publish(report, f"{output_root}/report").select(*columns)


def export_replace_previous(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite each destination, ``exports/name=<output name>/account_id=<id>``, with its latest successful export.

    A successful run is a full overwrite and any other run is a no-op, so only the latest successful run is written.
    Returns one row per destination; ``is_stale`` is true if its latest run did not succeed.
    """
    pages, pagination, runs = _evaluate_runs(spark, data_dir)
    destinations = Lookup.of(
        runs.rows.groupBy("account_id", "output_name", "name").agg(
            expr("count(*) AS runs"),
            expr("count_if(outcome = 'exported') AS successes"),
            expr(
                "max(IF(outcome = 'exported', struct(started_at, run_id, out_format, record_count), NULL)) AS kept"
            ),
            expr(
                "max_by(outcome, struct(started_at, run_id)) <> 'exported' AS is_stale"
            ),
        )
    )
    folder = ExportFolder(
        f"{output_folder(spark, out_dir)}/exports", ["name", "account_id"]
    )
    latest_successful_runs = destinations.where("successes > 0").select(
        "name", "account_id", "kept.*"
    )
    write_stats = _write_runs(folder, latest_successful_runs, pagination, pages)
    return destinations.rows.join(
        write_stats, ["name", "account_id"], "left"
    ).selectExpr(
        "account_id",
        "output_name",
        "runs",
        "successes",
        "kept.run_id AS kept_run_id",
        "record_count",
        "is_stale",
    )


def deliver_export_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each destination's latest successful export as a single file, ``<account_id>/<output name>``.

    Publishes and returns a ``manifest`` with sizes and checksums so that consumers can verify the files. The
    ``report`` lists each file's record count and ``real_path``. A file is written only if its ``outcome`` is
    ``delivered``. The other outcomes are:

    - ``bad_path``: a path segment is empty, ``.`` or ``..``, contains NUL, or is too long for a file system
    - ``is_folder``: the path is a parent directory of another file in the delivery
    - ``blocked``: the file system rejects the path, e.g. because an earlier delivery left a directory there
    """
    output_root = qualify_path(spark, output_folder(spark, out_dir))
    pages, pagination, runs = _evaluate_runs(spark, data_dir)
    files = Lookup.of(_validate_output_paths(runs.rows.where("outcome = 'exported'")))
    valid_files = files.where("outcome = 'delivered'")
    staging_folder = ExportFolder(qualify_path(spark, output_folder(spark)), RUN_KEY)
    parts = _write_runs(staging_folder, valid_files, pagination, pages).selectExpr(
        "run_id", "path AS parts"
    )
    merged_files = merge_part_files(attach(parts, valid_files, RUN_KEY), output_root)

    manifest = files.rows.join(merged_files, "file_path", "left").selectExpr(
        "file_path",
        "account_id",
        "run_id",
        "IF(outcome = 'delivered' AND sha256 IS NULL, 'blocked', outcome) AS outcome",
        "IF(sha256 IS NULL, NULL, record_count) AS record_count",
        "size_bytes",
        "sha256",
    )
    manifest = publish(manifest, f"{output_root}/manifest")
    real_path = concat(lit(f"{output_root.removeprefix('file:')}/"), "file_path").alias(
        "real_path"
    )
    publish(
        manifest.where("outcome = 'delivered'").select(
            "file_path", "record_count", real_path
        ),
        f"{output_root}/report",
    )
    return manifest


def export_resume_after_stop(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export restarted runs as JSONL from their original responses and retries, and return the lines written.

    Each page uses its earliest successful response, so another restart cannot change pages that already succeeded.
    Runs that are still incomplete are published as ``unfinished``, with the page to resume from.
    """
    output_root = output_folder(spark, out_dir)
    responses = stage(_first_successful_responses(spark, data_dir))
    pagination = checkpoint(
        walk_runs(responses, read_table(spark, data_dir, "export_runs"), "attempt")
    )
    summaries = Lookup.of(walk.summarize_walks(pagination, RUN_KEY))
    unfinished = summaries.rows.where(f"NOT ({walk.IS_FINISHED})").selectExpr(
        "run_id", "ending", "stop_page AS resume_page"
    )
    publish(unfinished, f"{output_root}/unfinished")

    finished = summaries.where(walk.IS_FINISHED).select(
        "run_id", "'jsonl' AS out_format", "elements_kept AS record_count"
    )
    _write_runs(
        ExportFolder(f"{output_root}/exports", RUN_KEY), finished, pagination, responses
    )

    lines = read_lines(
        spark, f"{output_root}/exports", "run_id bigint"
    ).withColumnRenamed("line", "record")
    lineage = attach(pagination.where("kept > 0"), finished, RUN_KEY).selectExpr(
        "run_id",
        "explode(sequence(first_seq, first_seq + kept - 1)) AS line_no",
        "page_no",
        "attempt",
    )
    records = with_record_metadata(
        lines.join(lineage.hint("merge"), ["run_id", "line_no"]), note="note"
    )
    return records.select(
        "run_id", "line_no", "page_no", "attempt", "record_id", "note", "record"
    )


def _evaluate_runs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, Lookup]:
    """Return the pages, their pagination state, and the ``outcome`` and destination of each run that has pages."""
    pages = read_table(spark, data_dir, "api_pages")
    runs = read_table(spark, data_dir, "export_runs")
    pagination = checkpoint(walk_runs(pages, runs))
    outcome = (
        when(~col("out_format").isin(*requests.FORMATS), "bad_format")
        .when(~expr(walk.IS_FINISHED), col("ending"))
        .when(expr("out_format = 'csv' AND NOT is_tabular"), "not_tabular")
        .otherwise("exported")
    )
    evaluated_runs = (
        runs.withColumns(
            {
                "output_name": requests.resolve_output_path(),
                "out_format": requests.out_format(),
            }
        )
        .join(walk.summarize_walks(pagination, RUN_KEY), "run_id")
        .withColumns({"outcome": outcome, "name": col("output_name")})
    )
    columns = (
        "run_id",
        "account_id",
        "started_at",
        "out_format",
        "output_name",
        "name",
        "outcome",
    )
    return (
        pages,
        pagination,
        Lookup.of(evaluated_runs.selectExpr(*columns, "elements_kept AS record_count")),
    )


def _validate_output_paths(runs: DataFrame) -> DataFrame:
    """Return the latest run for each ``file_path``, with the result of validating its path as ``outcome``."""
    latest_run = expr(
        "max(struct(started_at, run_id, out_format, record_count)) AS last"
    )
    is_invalid = f"piece IN ('', '.', '..') OR contains(piece, char(0)) OR octet_length(piece) > {_MAX_NAME_BYTES}"
    files = (
        runs.groupBy(
            "account_id", concat_ws("/", "account_id", "output_name").alias("file_path")
        )
        .agg(latest_run)
        .selectExpr(
            "file_path",
            "account_id",
            "last.*",
            f"exists(split(file_path, '/'), piece -> {is_invalid}) AS is_bad",
        )
    )
    depths = files.where("NOT is_bad").selectExpr(
        "*", "explode(sequence(1, regexp_count(file_path, '/'))) AS depth"
    )
    parent_dirs = depths.selectExpr(
        "substring_index(file_path, '/', depth) AS file_path", "true AS is_folder"
    ).distinct()
    outcome = "CASE WHEN is_bad THEN 'bad_path' WHEN is_folder THEN 'is_folder' ELSE 'delivered' END AS outcome"
    flagged_files = files.join(parent_dirs, "file_path", "left")
    return flagged_files.selectExpr(
        "file_path", "account_id", "run_id", "out_format", "record_count", outcome
    )


def _write_runs(
    folder: ExportFolder, runs: Lookup, pagination: DataFrame, pages: DataFrame
) -> DataFrame:
    """Write each run's retained elements in its ``out_format``, and return the counts per export."""
    elements = walk.extract_kept_elements(
        walk.with_bodies(attach(pagination, runs, RUN_KEY), pages, RUN_KEY)
    )
    return folder.write(elements, runs.rows).drop("out_format")


def _first_successful_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one response per page of the restarted runs: the earliest success, or else the earliest failure."""
    retries = read_table(spark, data_dir, "page_retries")
    restarted_runs = retries.select("run_id").distinct()
    first_attempts = attach(
        read_table(spark, data_dir, "api_pages"), restarted_runs, RUN_KEY, "left_semi"
    )
    attempts = retries.unionByName(
        first_attempts.withColumn("attempt", lit(0)).select(*retries.columns)
    )
    response = min_by(
        struct("attempt", "take", "status", "is_json", "body"),
        struct(has_failed(), "attempt"),
    )
    deduplicated = attempts.groupBy("run_id", "page_no").agg(response.alias("response"))
    return deduplicated.select("run_id", "page_no", "response.*")
