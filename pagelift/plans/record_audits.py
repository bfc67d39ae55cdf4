"""Audit landed records to check that exports are complete."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lead, percentile, row_number

from pagelift.functions import json_text
from pagelift.functions.scalars import to_date
from pagelift.operators.joins import Lookup, attach
from pagelift.operators.records import UPDATE_KEY, with_record_metadata
from pagelift.operators.sightings import (
    COLLECTION_KEY,
    POSITION_KEY,
    RECORD_KEY,
    get_current_versions,
    extract_observations,
)
from pagelift.operators.snapshots import (
    DELIVERY_KEY,
    run_order_window,
    filter_snapshots,
)
from pagelift.sources.tables import read_table
from pagelift.storage import checkpoint, stage


def offset_drift_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records duplicated within a run by offset drift, and flag duplicates whose content differs.

    Duplicates are detected by id first, so only their payloads are joined back and compared.
    """
    landed = read_table(spark, data_dir, "landed_records")
    key_cols = ["run_id", *RECORD_KEY]
    positions = checkpoint(
        extract_observations(landed).select(*RECORD_KEY, *POSITION_KEY).distinct()
    )
    counts = positions.groupBy(*key_cols).agg(
        count("*").alias("sightings"),
        F.min("page_no").alias("first_page"),
        F.max("page_no").alias("last_page"),
    )
    duplicates = attach(positions, counts.where("sightings > 1"), key_cols)
    payloads = attach(landed.select(*POSITION_KEY, "record"), duplicates, POSITION_KEY)
    digests = payloads.withColumn("digest", json_text.content_digest("record"))
    return digests.groupBy(*counts.columns).agg(
        expr("min(digest) <> max(digest) AS is_conflicting")
    )


def offset_drift_skips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that are missing from a snapshot but present in both an earlier and a later one."""
    delivered_ids = checkpoint(_read_delivered_ids(spark, data_dir))
    snapshot_runs = filter_snapshots(
        delivered_ids.select(*DELIVERY_KEY).distinct(),
        read_table(spark, data_dir, "export_runs"),
    )
    snapshots = Lookup.of(
        snapshot_runs.select(
            *DELIVERY_KEY, row_number().over(run_order_window()).alias("snapshot_no")
        )
    )
    # The ids are already deduplicated, so each record has at most one row per snapshot.
    record_window = Window.partitionBy(*RECORD_KEY).orderBy("snapshot_no")
    with_next_snapshot = attach(delivered_ids, snapshots, DELIVERY_KEY).withColumns(
        {
            "next_no": lead("snapshot_no").over(record_window),
            "after_run_id": lead("run_id").over(record_window),
        }
    )
    skipped = with_next_snapshot.where("next_no > snapshot_no + 1").selectExpr(
        *RECORD_KEY,
        "run_id AS before_run_id",
        "after_run_id",
        "explode(sequence(snapshot_no + 1, next_no - 1)) AS snapshot_no",
    )
    return attach(skipped, snapshots, [*COLLECTION_KEY, "snapshot_no"]).select(
        *COLLECTION_KEY, "run_id", "record_id", "before_run_id", "after_run_id"
    )


def snapshot_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each snapshot's record count with the median of the previous three.

    A snapshot below half the median is flagged as suspect and should not be used to infer deletions.
    """
    record_counts = (
        _read_delivered_ids(spark, data_dir)
        .groupBy(*DELIVERY_KEY)
        .agg(count("*").alias("record_count"))
    )
    snapshots = filter_snapshots(
        record_counts, read_table(spark, data_dir, "export_runs")
    )
    rolling_median = percentile("record_count", 0.5).over(
        run_order_window().rowsBetween(-3, -1)
    )
    return snapshots.withColumn("usual_count", rolling_median).selectExpr(
        *DELIVERY_KEY,
        "record_count",
        "usual_count",
        "coalesce(record_count < usual_count / 2, false) AS is_suspect",
    )


def update_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each incremental run, count the returned records that were last updated before the requested date."""
    since = to_date(json_text.pick("filter_json", (UPDATE_KEY,))[0])
    runs = read_table(spark, data_dir, "export_runs").select(
        "run_id", since.alias("since_date")
    )
    landed = attach(
        read_table(spark, data_dir, "landed_records"),
        runs.where("since_date IS NOT NULL"),
        ["run_id"],
    )
    records = (
        with_record_metadata(landed)
        .where("is_record")
        .select(*POSITION_KEY, "since_date", "updated_at")
        .distinct()
    )
    return records.groupBy("run_id", "since_date").agg(
        expr("count_if(date(updated_at) >= since_date) AS in_range"),
        expr("count_if(date(updated_at) < since_date) AS too_old"),
        expr("count_if(updated_at IS NULL) AS undated"),
        expr("min(updated_at) AS oldest_update"),
    )


def review_sample(
    spark: SparkSession, data_dir: str, sample_size: int = 20
) -> DataFrame:
    """Return a deterministic spot-check sample of each collection that teams can reproduce independently.

    Selects the records with the lowest SHA-256 of ``<entity>/<record_id>``, which is stable under edits and reordering.
    """
    records = stage(
        get_current_versions(read_table(spark, data_dir, "landed_records"), "record")
    )
    digest_window = Window.partitionBy(*COLLECTION_KEY).orderBy("digest", "record_id")
    # Spark applies the limit within each task first, so a large collection is never shuffled to a single task in full.
    sampled = (
        records.withColumn("digest", expr("sha2(concat(entity, '/', record_id), 256)"))
        .withColumn("sample_no", row_number().over(digest_window))
        .where(col("sample_no") <= sample_size)
    )
    populations = records.groupBy(*COLLECTION_KEY).agg(count("*").alias("population"))
    return sampled.select(*COLLECTION_KEY, "sample_no", "record_id", "record").join(
        populations, list(COLLECTION_KEY)
    )


def _read_delivered_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        extract_observations(read_table(spark, data_dir, "landed_records"))
        .select(*DELIVERY_KEY, "record_id")
        .distinct()
    )
