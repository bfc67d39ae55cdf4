"""Deduplicate and order record observations from repeated and overlapping exports.

An *observation* is a landed JSON object that has a ``record_id``. Ids are unique only within an account and entity.
The *current version* of a record is its observation with the latest ``updated_at`` (nulls sort lowest). Ties go to
the one fetched last, so a late-arriving stale version never replaces a newer one.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    collect_set,
    isnotnull,
    isnull,
    lit,
    max_by,
    pmod,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)

from pagelift.functions.times import time_bucket
from pagelift.operators import joins
from pagelift.operators.ordering import OrderedGroups
from pagelift.operators.records import UPDATE_KEY, with_record_metadata
from pagelift.storage import stage

COLLECTION_KEY = ("account_id", "entity")
RECORD_KEY = (*COLLECTION_KEY, "record_id")
POSITION_KEY = ("run_id", "page_no", "pos")
FETCH_ORDER = ("fetched_at", *POSITION_KEY)
VERSION_ORDER = ("updated_at", *FETCH_ORDER)

_SAMPLES_PER_HOT_RECORD = 100
_BLOCK_BOUNDARIES_PER_MINUTE = 500


def extract_observations(landed: DataFrame, **extra_keys: str) -> DataFrame:
    """Return the observations in the landed rows, with ``extra_keys`` as string columns. Does not deduplicate."""
    return (
        with_record_metadata(landed, **extra_keys)
        .where("record_id IS NOT NULL")
        .drop("is_record")
    )


def latest_version_agg(*columns: str) -> Column:
    """Aggregate a record's observations into the struct ``newest``, holding ``columns`` of the current version."""
    return max_by(struct(*columns), struct(*VERSION_ORDER)).alias("newest")


def get_current_versions(
    landed: DataFrame, *columns: str, **extra_keys: str
) -> DataFrame:
    """Return one row per record, with ``columns`` and the string values of ``extra_keys`` from its current version."""
    latest = (
        extract_observations(landed, **extra_keys)
        .groupBy(*RECORD_KEY)
        .agg(latest_version_agg(*columns, *extra_keys))
    )
    return latest.select(*RECORD_KEY, "newest.*")


def reduce_to_current(
    landed: DataFrame, count_sightings: bool = False, **aggregates: Column
) -> DataFrame:
    """Return current versions and invalid rows from a single aggregation. Duplicate input rows have no effect.

    ``problem`` is null for a current version, and ``not_object`` or ``no_id`` for invalid rows, which are returned
    individually. If ``count_sightings`` is set, ``sightings`` counts the distinct input rows in each group. Any
    additional ``aggregates`` are computed over all rows in the group.

    Each JSON string is parsed once and shuffled at most once. Positions are counted with ``collect_set`` unless
    sampling finds a hot key. In that case the parsed rows are staged, and only keys and positions are deduplicated.
    """
    group_keys = [*RECORD_KEY, "alone"]
    rows = with_record_metadata(landed).withColumn(
        "alone", when(isnull("record_id"), struct(*POSITION_KEY))
    )
    version_order = when(isnotnull("is_record"), struct(*VERSION_ORDER))
    agg_exprs = [
        max_by(struct(*VERSION_ORDER, "record", "is_record"), version_order).alias(
            "newest"
        )
    ]
    agg_exprs += [expr.alias(name) for name, expr in aggregates.items()]
    if count_sightings and _find_hot_records(_sample_observations(landed)) is None:
        agg_exprs.append(
            size(collect_set(struct(*POSITION_KEY))).cast("long").alias("sightings")
        )
    elif count_sightings:
        rows = stage(rows)
        counts = (
            rows.select(*group_keys, *POSITION_KEY)
            .distinct()
            .groupBy(*group_keys)
            .count()
        )
        rows = rows.unionByName(counts, allowMissingColumns=True)
        agg_exprs.append(F.sum("count").alias("sightings"))
    problem = "CASE WHEN NOT newest.is_record THEN 'not_object' WHEN record_id IS NULL THEN 'no_id' END AS problem"
    return (
        rows.groupBy(*group_keys)
        .agg(*agg_exprs)
        .selectExpr("*", "newest.*", problem)
        .drop("alone", "newest", "is_record")
    )


def get_quarantined_rows(reduced: DataFrame) -> DataFrame:
    """Return the invalid rows from the output of :func:`reduce_to_current`."""
    return reduced.where("problem IS NOT NULL").select(
        *COLLECTION_KEY, *FETCH_ORDER, "problem", "record"
    )


def order_observations(landed: DataFrame) -> tuple[DataFrame, OrderedGroups]:
    """Return the deduplicated observations and their ordering within each record.

    Most records have few observations and need a single window, which shares its shuffle with deduplication. A
    placeholder id can have an unbounded number, so a hash-based sample detects these hot keys. Only they are split
    into blocks: by fetch minute, then at sampled boundaries within each minute. Sampling affects only partitioning,
    never the result.

    The partition count scales with the size of the JSON, so the data sorted per task does not grow with the table.
    """
    observations = extract_observations(landed)
    sample = _sample_observations(landed)
    num_partitions = joins.estimate_sort_partitions(landed)
    hot_keys = _find_hot_records(sample)
    if hot_keys is None:
        deduplicated = observations.repartition(
            num_partitions, *RECORD_KEY
        ).dropDuplicates([*RECORD_KEY, *FETCH_ORDER])
        return deduplicated, OrderedGroups(RECORD_KEY, FETCH_ORDER, None)

    def with_minute_bucket(rows: DataFrame) -> DataFrame:
        minute = when(isnotnull("group_rows"), time_bucket("fetched_at", 1))
        return (
            joins.with_group_rows(rows, RECORD_KEY, hot_keys)
            .withColumn("minute", minute)
            .drop("group_rows")
        )

    bucket_key = [*RECORD_KEY, "minute"]
    sort_key = struct(*FETCH_ORDER)
    position_hash = xxhash64(*POSITION_KEY)
    ranked = with_minute_bucket(sample).withColumn(
        "rank",
        row_number().over(Window.partitionBy(*bucket_key).orderBy(position_hash)),
    )
    boundaries = ranked.where(
        f"minute IS NOT NULL AND rank <= {_BLOCK_BOUNDARIES_PER_MINUTE}"
    )
    joined = joins.attach(
        with_minute_bucket(observations),
        boundaries.groupBy(*bucket_key).agg(collect_list(sort_key).alias("cuts")),
        bucket_key,
        "left",
    )
    block_index = size(F.filter("cuts", lambda boundary: boundary <= sort_key)).alias(
        "cuts_passed"
    )
    with_blocks = joined.withColumn(
        "block", when(isnotnull("minute"), struct("minute", block_index))
    ).drop("minute", "cuts")
    deduplicated = stage(
        with_blocks.repartition(num_partitions, *POSITION_KEY).dropDuplicates(
            list(POSITION_KEY)
        )
    )
    return deduplicated.repartition(
        num_partitions, *RECORD_KEY, "block"
    ), OrderedGroups(RECORD_KEY, FETCH_ORDER, "block")


def compute_high_water_marks(records: DataFrame, observed_at_col: str) -> DataFrame:
    """Compute each collection's ``high_water`` mark and the ``next_filter`` for its next incremental export.

    A record with ``updated_at`` later than ``observed_at_col`` counts as ``future_dated`` and never advances the mark,
    since the next export would then skip real changes. Without a mark the filter is null, which means a full export.
    """
    marks = records.groupBy(*COLLECTION_KEY).agg(
        F.expr(
            f"max(IF(updated_at <= {observed_at_col}, updated_at, NULL)) AS high_water"
        ),
        F.expr(f"count_if(updated_at > {observed_at_col}) AS future_dated"),
    )
    next_filter = f"""concat('{{"{UPDATE_KEY}":"', string(date(high_water)), '"}}') AS next_filter"""
    return marks.selectExpr(*COLLECTION_KEY, "high_water", next_filter, "future_dated")


def _sample_observations(landed: DataFrame) -> DataFrame:
    """Sample observations by position hash, so that only the sampled rows are parsed."""
    sampled = landed.where(pmod(xxhash64(*POSITION_KEY), lit(_sampling_step())) == 0)
    return extract_observations(sampled).select(*RECORD_KEY, *FETCH_ORDER)


def _find_hot_records(sample: DataFrame) -> DataFrame | None:
    return joins.find_hot_groups(
        sample, RECORD_KEY, joins.HOT_GROUP_ROWS // _sampling_step()
    )


def _sampling_step() -> int:
    return max(joins.HOT_GROUP_ROWS // _SAMPLES_PER_HOT_RECORD, 1)
