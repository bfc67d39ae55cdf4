"""Track record changes across exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, isnull, lag, lead, size, when

from pagelift.functions.binding import with_pushdown_barrier
from pagelift.functions.json_text import differences
from pagelift.operators.joins import attach
from pagelift.operators.sightings import (
    COLLECTION_KEY,
    POSITION_KEY,
    RECORD_KEY,
    order_observations,
    extract_observations,
)
from pagelift.operators.snapshots import (
    DELIVERY_KEY,
    get_deliveries,
    run_order_window,
    filter_snapshots,
)
from pagelift.sinks.tables import publish
from pagelift.sources.tables import read_table
from pagelift.storage import output_folder


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records ``added``, ``removed`` or ``changed`` between each collection's two latest snapshots."""
    landed = read_table(spark, data_dir, "landed_records")
    window = run_order_window()
    latest_run_pairs = (
        filter_snapshots(
            get_deliveries(landed), read_table(spark, data_dir, "export_runs")
        )
        .withColumns(
            {
                "old_run_id": lag("run_id").over(window),
                "later_run_id": lead("run_id").over(window),
            }
        )
        .where("old_run_id IS NOT NULL AND later_run_id IS NULL")
        .selectExpr(*COLLECTION_KEY, "old_run_id", "run_id AS new_run_id")
        .selectExpr("*", "explode(array(old_run_id, new_run_id)) AS run_id")
    )
    record_pairs = (
        extract_observations(attach(landed, latest_run_pairs, DELIVERY_KEY))
        .groupBy(*RECORD_KEY, "old_run_id", "new_run_id")
        .agg(
            expr(
                "max_by(record, IF(run_id = old_run_id, struct(page_no, pos), NULL)) AS old"
            ),
            expr(
                "max_by(record, IF(run_id = new_run_id, struct(page_no, pos), NULL)) AS new"
            ),
        )
    )
    changed_key_count = when(
        expr("old IS NOT NULL AND new IS NOT NULL"), size(differences("old", "new"))
    )
    return (
        record_pairs.withColumn(
            "changed_keys", with_pushdown_barrier(changed_key_count)
        )
        .where("changed_keys IS DISTINCT FROM 0")
        .selectExpr(
            *RECORD_KEY,
            "old_run_id",
            "new_run_id",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
            "changed_keys",
        )
    )


def record_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish ``history``, an SCD Type 2 table of record versions with contiguous validity periods by fetch time.

    An observation that differs from the previous one starts a new version, even if it reverts to earlier content.
    """
    observations, ordering = order_observations(
        read_table(spark, data_dir, "landed_records")
    )
    with_previous = ordering.with_last_before(observations, "previous", col("record"))
    is_new_version = isnull("previous") | (size(differences("previous", "record")) > 0)
    flagged = with_previous.withColumn("starts", with_pushdown_barrier(is_new_version))
    numbered = ordering.with_sums_before(flagged, versions_before=expr("int(starts)"))
    # An observation that starts a new version emits an extra row to set the previous version's valid_to.
    exploded = numbered.selectExpr(
        "*",
        "explode(IF(starts AND versions_before > 0, array(true, false), array(true))) AS is_own",
    )
    versions = exploded.groupBy(
        *RECORD_KEY, expr("int(versions_before + int(starts AND is_own)) AS version_no")
    ).agg(
        expr("min(fetched_at) AS valid_from"),
        expr("max(IF(is_own, NULL, fetched_at)) AS valid_to"),
        expr("count_if(is_own) AS sightings"),
        expr("max(IF(is_own AND starts, record, NULL)) AS record"),
    )
    return publish(versions, f"{output_folder(spark, out_dir)}/history")


def field_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change feed with one row per top-level key whose string value changed since the previous observation."""
    observations, ordering = order_observations(
        read_table(spark, data_dir, "landed_records")
    )
    changed_records = ordering.with_last_before(
        observations, "previous", col("record")
    ).where("previous <> record")
    changes = changed_records.select(
        "*", explode(differences("previous", "record")).alias("key_name", "texts")
    )
    return changes.selectExpr(
        *POSITION_KEY, "key_name", *RECORD_KEY, "fetched_at AS seen_at", "texts.*"
    )
