"""Jobs that sync the target with the extracted records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    expr,
    isnull,
    lit,
    map_keys,
    posexplode_outer,
    size,
    when,
)

from pagelift.functions import json_text
from pagelift.operators.joins import Lookup, attach
from pagelift.operators.records import (
    UPDATE_KEY,
    with_record_metadata,
    with_update_times,
)
from pagelift.operators.sightings import (
    COLLECTION_KEY,
    POSITION_KEY,
    RECORD_KEY,
    get_current_versions,
    get_quarantined_rows,
    reduce_to_current,
    extract_observations,
    compute_high_water_marks,
)
from pagelift.operators.snapshots import (
    DELIVERY_KEY,
    IS_FULL_RUN,
    get_deliveries,
    filter_snapshots,
)
from pagelift.sinks.tables import publish
from pagelift.sources.tables import read_table
from pagelift.storage import checkpoint, output_folder


def current_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate all exports into the table ``current``, with one version per record, partitioned by entity.

    Rows that are not JSON objects or have no id are published as ``quarantine``.
    """
    output_root = output_folder(spark, out_dir)
    deduplicated = checkpoint(
        reduce_to_current(
            read_table(spark, data_dir, "landed_records"), count_sightings=True
        )
    )
    publish(get_quarantined_rows(deduplicated), f"{output_root}/quarantine")
    current = deduplicated.where("problem IS NULL").select(
        *RECORD_KEY, "run_id", "updated_at", "record", "sightings"
    )
    return publish(current, f"{output_root}/current", ["entity"])


def upsert_into_target(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the current versions into the target records and publish them as ``target``, with each key's ``action``.

    A target edit that is newer than the source version is preserved as ``kept_newer``; the source wins ties.
    No records are deleted.
    """
    action = (
        when(isnull("target_record"), "inserted")
        .when(isnull("source_record"), "target_only")
        .when(
            size(json_text.differences("source_record", "target_record")) == 0,
            "unchanged",
        )
        .when(expr("struct(target_at AS at) > struct(source_at AS at)"), "kept_newer")
        .otherwise("updated")
    )
    use_source = "action IN ('inserted', 'updated')"
    merged = (
        _join_source_and_target(spark, data_dir)
        .withColumn("action", action)
        .selectExpr(
            *RECORD_KEY,
            "action",
            f"IF({use_source}, source_at, target_at) AS updated_at",
            f"IF({use_source}, source_record, target_record) AS record",
        )
    )
    return publish(merged, f"{output_folder(spark, out_dir)}/target")


def target_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source and target by key and content, returning a sign-off report with one row per collection.

    ``worst_key`` is the top-level key that differs in the most records.
    """
    exists_in_both = expr("source_record IS NOT NULL AND target_record IS NOT NULL")
    changed_keys = when(
        exists_in_both,
        map_keys(json_text.differences("source_record", "target_record")),
    )
    # Each record explodes to one row per changed key, so count the record only on its first row.
    key_diffs = _join_source_and_target(spark, data_dir).select(
        *COLLECTION_KEY,
        isnull("target_record").alias("is_source_only"),
        isnull("source_record").alias("is_target_only"),
        posexplode_outer(changed_keys).alias("place", "key_name"),
    )
    conditions = {
        "matching": "place IS NULL AND NOT is_source_only AND NOT is_target_only",
        "differing": "place = 0",
        "source_only": "is_source_only",
        "target_only": "is_target_only",
    }
    key_counts = key_diffs.groupBy(*COLLECTION_KEY, "key_name").agg(
        expr("count(key_name) AS records"),
        *(expr(f"count_if({cond}) AS {name}") for name, cond in conditions.items()),
    )
    return key_counts.groupBy(*COLLECTION_KEY).agg(
        *(F.sum(name).alias(name) for name in conditions),
        expr("min_by(key_name, struct(-records, key_name)) AS worst_key"),
    )


def propagate_deletions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish all target records as ``target`` with an ``is_deleted`` flag, and return the soft-deleted rows.

    The API does not report deletions. A record is considered deleted if it is missing from its collection's latest
    snapshot and no run has observed it since that snapshot started.
    """
    observations = extract_observations(read_table(spark, data_dir, "landed_records"))
    run_records = checkpoint(
        observations.groupBy(*RECORD_KEY, "run_id").agg(
            F.max("fetched_at").alias("fetched_at")
        )
    )
    snapshots = filter_snapshots(
        run_records.select(*DELIVERY_KEY).distinct(),
        read_table(spark, data_dir, "export_runs"),
    )
    latest_snapshots = Lookup.of(
        snapshots.groupBy(*COLLECTION_KEY).agg(
            expr("max_by(run_id, struct(started_at, run_id)) AS snapshot_run_id"),
            expr("max(started_at) AS snapshot_at"),
        )
    )
    record_status = (
        attach(run_records, latest_snapshots, COLLECTION_KEY)
        .groupBy(*RECORD_KEY)
        .agg(
            expr("max(fetched_at) AS last_seen_at"),
            expr(
                "bool_or(run_id = snapshot_run_id OR fetched_at >= snapshot_at) AS is_alive"
            ),
        )
    )
    target = attach(
        read_table(spark, data_dir, "target_records"),
        latest_snapshots,
        COLLECTION_KEY,
        "left",
    )
    flagged = (
        target.join(record_status, list(RECORD_KEY), "left")
        .withColumn(
            "is_deleted", expr("snapshot_run_id IS NOT NULL AND is_alive IS NOT TRUE")
        )
        .drop("is_alive")
    )
    deleted = publish(flagged, f"{output_folder(spark, out_dir)}/target").where(
        "is_deleted"
    )
    return deleted.selectExpr(
        *RECORD_KEY, "snapshot_run_id", "snapshot_at AS deleted_as_of", "last_seen_at"
    )


def apply_incremental_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge each collection's latest snapshot with the delta runs started after it, and publish as ``collections``.

    A delta run has no record limit and filters only by ``lastUpdate``. The latest observation of each record is kept.
    ``origin`` indicates whether it comes from the ``snapshot`` only, or was ``replaced`` or ``added`` by a delta.
    """
    landed = read_table(spark, data_dir, "landed_records")
    is_delta = isnull("max_records") & (
        json_text.object_keys("filter_json") == array(lit(UPDATE_KEY))
    )
    run_types = read_table(spark, data_dir, "export_runs").select(
        "run_id",
        "started_at",
        expr(IS_FULL_RUN).alias("is_full"),
        is_delta.alias("is_delta"),
    )
    base_run = expr("max(IF(is_full, struct(started_at, run_id), NULL))").over(
        Window.partitionBy(*COLLECTION_KEY)
    )
    runs_to_apply = (
        get_deliveries(landed)
        .join(run_types, "run_id")
        .withColumn("base", base_run)
        .where("run_id = base.run_id OR is_delta AND started_at > base.started_at")
        .select(*DELIVERY_KEY, "started_at", "is_full")
    )
    origin = "CASE WHEN bool_and(is_full) THEN 'snapshot' WHEN bool_or(is_full) THEN 'replaced' ELSE 'added' END"
    latest_version = (
        "max_by(struct(run_id, record), struct(started_at, run_id, page_no, pos))"
    )
    merged = (
        extract_observations(attach(landed, runs_to_apply, DELIVERY_KEY))
        .groupBy(*RECORD_KEY)
        .agg(expr(origin).alias("origin"), expr(latest_version).alias("winner"))
        .select(*RECORD_KEY, "winner.run_id", "origin", "winner.record")
    )
    return publish(merged, f"{output_folder(spark, out_dir)}/collections")


def next_update_filters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish ``filters``: the ``lastUpdate`` high-water mark filter for each collection's next export."""
    records = with_record_metadata(read_table(spark, data_dir, "landed_records")).where(
        "is_record"
    )
    timestamps = records.select(
        *COLLECTION_KEY, *POSITION_KEY, "updated_at", "fetched_at"
    ).distinct()
    return publish(
        compute_high_water_marks(timestamps, "fetched_at"),
        f"{output_folder(spark, out_dir)}/filters",
    )


def _join_source_and_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join source and target on the record key, keeping both records and their update times."""
    current = get_current_versions(
        read_table(spark, data_dir, "landed_records"), "record", "updated_at"
    )
    source = current.selectExpr(
        *RECORD_KEY, "record AS source_record", "updated_at AS source_at"
    )
    target_records = with_update_times(read_table(spark, data_dir, "target_records"))
    target = target_records.selectExpr(
        *RECORD_KEY, "record AS target_record", "updated_at AS target_at"
    )
    return source.join(target, list(RECORD_KEY), "full")
