"""Consolidate archived JSONL and CSV exports into one deduplicated table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnull,
    lit,
    max_by,
    struct,
    to_json,
    when,
)

from pagelift.functions.maps import map_with_last_values
from pagelift.functions.requests import FORMATS
from pagelift.operators.contents import IS_NOT_BLANK, data_rows
from pagelift.operators.joins import Lookup, attach
from pagelift.operators.records import with_record_metadata
from pagelift.operators.sightings import (
    COLLECTION_KEY,
    RECORD_KEY,
    extract_observations,
)
from pagelift.sinks.tables import publish
from pagelift.sources.files import read_csv_texts, read_lines
from pagelift.storage import output_folder, stage


def load_archive(
    archive_dir: str,
    files: DataFrame,
    runs: DataFrame,
    landed: DataFrame,
    out_dir: str | None = None,
) -> DataFrame:
    """Consolidate the exports in ``<archive_dir>/<out_format>/run_id=<id>``, and flag records found only there.

    ``files`` lists the exports with ``run_id``, ``out_format`` and ``written_at``, and ``runs`` provides each one's
    account and entity. An *entry* is a JSONL line that is an object, or a terminated CSV row with as many cells as its
    header; empty cells are null. Entries are deduplicated by id, keeping the latest ``updated_at``, with ties going to
    the one written last. ``copies`` counts the entries per id, and ``only_in_files`` is true if no ``landed`` record
    has the id.

    Returns the deduplicated records and publishes these tables, overwriting any earlier load:

    - ``records``: the deduplicated records with their full ``record``, partitioned by entity
    - ``quarantine``: invalid lines and rows, with their position in the file (``place``) and their ``problem``
    - ``skipped_files``: files from unknown runs or in unsupported formats
    """
    spark = files.sparkSession
    out_path = output_folder(spark, out_dir)
    skip_reason = when(isnull("entity"), "unknown_run").when(
        ~col("out_format").isin(*FORMATS), "other_format"
    )
    run_files = files.join(runs.select("run_id", *COLLECTION_KEY), "run_id", "left")
    file_lookup = Lookup.of(
        run_files.select(
            "run_id",
            "out_format",
            "written_at",
            *COLLECTION_KEY,
            skip_reason.alias("reason"),
        )
    )
    publish(
        file_lookup.rows.where("reason IS NOT NULL").select(
            "run_id", "out_format", "reason"
        ),
        f"{out_path}/skipped_files",
    )

    raw_records = _read_jsonl_records(spark, f"{archive_dir}/jsonl").unionByName(
        _read_csv_records(spark, f"{archive_dir}/csv")
    )
    matched = attach(
        raw_records, file_lookup.where("reason IS NULL"), ["run_id", "out_format"]
    )
    problem = "coalesce(problem, CASE WHEN NOT is_record THEN 'not_object' WHEN record_id IS NULL THEN 'no_id' END)"
    entries = stage(
        with_record_metadata(matched, note="note").withColumn("problem", expr(problem))
    )
    invalid = entries.where("problem IS NOT NULL").withColumnRenamed("record", "text")
    publish(
        invalid.select("run_id", "out_format", "place", "piece", "problem", "text"),
        f"{out_path}/quarantine",
    )

    version = struct("run_id", "out_format", "updated_at", "note", "record")
    latest_version = max_by(
        version, struct("updated_at", "written_at", "run_id", "place")
    ).alias("winner")
    deduplicated = (
        entries.where("problem IS NULL")
        .groupBy(*RECORD_KEY)
        .agg(latest_version, count("*").alias("copies"))
    )
    landed_keys = (
        extract_observations(landed)
        .select(*RECORD_KEY, lit(True).alias("is_landed"))
        .distinct()
    )
    records = deduplicated.join(landed_keys, list(RECORD_KEY), "left")
    records = records.selectExpr(
        *RECORD_KEY, "winner.*", "copies", "is_landed IS NULL AS only_in_files"
    )
    return publish(records, f"{out_path}/records", ["entity"]).drop("record")


def _read_jsonl_records(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_lines(spark, folder, "run_id bigint").where(IS_NOT_BLANK)
    null_columns = ("bigint(NULL) AS piece", "string(NULL) AS problem")
    return lines.selectExpr(
        "run_id",
        "'jsonl' AS out_format",
        "line_no AS place",
        *null_columns,
        "line AS record",
    )


def _read_csv_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read valid CSV rows as JSON objects with string values, and invalid rows as raw text."""
    rows = data_rows(read_csv_texts(spark, folder, "run_id bigint"))
    problem = expr(
        "CASE WHEN NOT is_good THEN 'bad_row' WHEN NOT is_ended THEN 'torn_row' END"
    )
    cells = map_with_last_values(
        col("header"), expr("transform(cells, cell -> nullif(cell, ''))")
    )
    record = when(isnull(problem), to_json(cells)).otherwise(col("row"))
    validated = rows.withColumns({"problem": problem, "record": record})
    return validated.selectExpr(
        "run_id", "'csv' AS out_format", "row_no AS place", "piece", "problem", "record"
    )
