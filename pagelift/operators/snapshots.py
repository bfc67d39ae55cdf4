"""Treat full exports as snapshots of their collections.

A *snapshot* is the non-empty set of observations for an account and entity from a run with no record limit or
filter. Only snapshots can reveal deletions. If an id is duplicated within a snapshot, the later position is used.

Observations are first reduced to one row per *delivery*, meaning an account, entity and run. Only those rows are
joined to the runs table and sorted, so neither step depends on the number of records in a run or collection.
"""

from pyspark.sql import DataFrame, Window, WindowSpec

from pagelift.operators.sightings import COLLECTION_KEY, extract_observations

IS_FULL_RUN = "max_records IS NULL AND filter_json IS NULL"
DELIVERY_KEY = (*COLLECTION_KEY, "run_id")


def get_deliveries(landed: DataFrame) -> DataFrame:
    """Return each distinct account, entity and run with at least one observation."""
    return extract_observations(landed).select(*DELIVERY_KEY).distinct()


def filter_snapshots(deliveries: DataFrame, runs: DataFrame) -> DataFrame:
    """Filter a table with one row per delivery to the snapshots, and add each run's ``started_at``."""
    return deliveries.join(
        runs.where(IS_FULL_RUN).select("run_id", "started_at"), "run_id"
    )


def run_order_window() -> WindowSpec:
    """Return a window over each collection's deliveries, ordered by ``started_at``, then ``run_id``."""
    return Window.partitionBy(*COLLECTION_KEY).orderBy("started_at", "run_id")
