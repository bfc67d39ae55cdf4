"""Tests for physical plan properties that cannot be observed in the results of small inputs."""

import re
from unittest import mock

import pytest

from pagelift import storage
from pagelift.operators import headers, joins, walk
from pagelift.operators.sightings import order_observations, reduce_to_current
from pagelift.plans import (
    changes,
    estimates,
    pages,
    profiling,
    record_audits,
    records,
    service_health,
    sync,
)
from pagelift.sinks.exports import ExportFolder
from pagelift.sources import tables


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def header_appearances(spark, data_dir):
    """Capture the intermediate DataFrame of ``ordered_key_union`` before it is checkpointed to measure its size."""
    with mock.patch.object(
        headers, "checkpoint", wraps=headers.checkpoint
    ) as checkpoint_spy:
        records.ordered_key_union(spark, data_dir)
    return checkpoint_spy.call_args.args[0].select("*")


@pytest.fixture(autouse=True)
def whole_scan_descriptions(set_conf):
    set_conf("spark.sql.maxMetadataStringLength", "2000")


@pytest.mark.parametrize(
    "job",
    [
        pages.envelope_unwrap,
        header_appearances,
        records.align_records,
        profiling.field_profile,
        profiling.schema_drift,
        record_audits.snapshot_volume_check,
        estimates.approx_extraction_coverage,
    ],
)
def test_plan_parses_json_in_one_operator_and_runs_in_jvm(spark, odd_dir, job):
    plan = get_physical_plan(job(spark, odd_dir))
    assert (
        sum("from_json" in operator for operator in re.split(r"\n[ :]*[+:]- ", plan))
        == 1
    )
    assert not re.search(
        "Python|InArrow|SinglePartition|CartesianProduct|NestedLoop", plan
    )


@pytest.mark.parametrize(
    "job", [service_health.peak_request_rate, estimates.approx_latency_quantiles]
)
def test_timing_jobs_prune_body_column(spark, odd_dir, job):
    assert (
        "body"
        not in re.search("ReadSchema: (.*)", get_physical_plan(job(spark, odd_dir)))[1]
    )


def test_page_stats_skip_parsing_failed_pages(spark):
    body_expr = "IF(id = 0, '[1, 2]', raise_error('A failed page was read')) AS body"
    status_exprs = ("IF(id = 1, 500, 200) AS status", "id < 2 AS is_json")
    landed_df = spark.range(3).selectExpr(
        "id AS page_no", "2 AS take", *status_exprs, body_expr
    )
    assert [
        page.list_length for page in walk.compute_page_stats(landed_df).collect()
    ] == [2, 0, 0]


def test_entity_filter_is_pushed_down(spark, odd_dir):
    assert "EqualTo(entity,contacts)" in get_physical_plan(
        records.align_records(spark, odd_dir)
    )


def test_versions_and_samples_are_reduced_before_the_shuffle(spark, odd_dir):
    assert "partial_max_by" in get_physical_plan(
        sync.target_reconciliation(spark, odd_dir)
    )
    assert re.search(
        "WindowGroupLimit .*Partial",
        get_physical_plan(record_audits.review_sample(spark, odd_dir)),
    )


def count_text_shuffles(df) -> int:
    """Count the exchanges that shuffle record text, either as a column or in an aggregation buffer."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    return sum(
        bool(re.search(r"\b(record|first|valueWithExtremumOrdering|max)#", columns))
        for columns in inputs
    )


@pytest.fixture
def as_on_a_cluster(monkeypatch):
    monkeypatch.setattr(tables, "_is_too_small_to_split", lambda *_: False)


def test_version_and_change_queries_shuffle_record_text_once(
    spark, odd_dir, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr(changes, "publish", lambda df, _: df)
    current_df = reduce_to_current(
        tables.read_table(spark, odd_dir, "landed_records"), count_sightings=True
    )
    for df in (
        current_df,
        changes.field_change_log(spark, odd_dir),
        changes.record_history(spark, odd_dir),
    ):
        assert count_text_shuffles(df) == 1


def test_counting_observations_does_not_reparse_json(
    spark, odd_dir, monkeypatch, as_on_a_cluster
):
    landed_df = tables.read_table(spark, odd_dir, "landed_records")
    plan = get_physical_plan(reduce_to_current(landed_df, count_sightings=True))
    assert plan.count("FileScan") == plan.count("Exchange") == 1

    monkeypatch.setattr(joins, "HOT_GROUP_ROWS", 1)
    hot_key_result_df = reduce_to_current(landed_df, count_sightings=True)
    assert not re.search("collect_set|from_json", get_physical_plan(hot_key_result_df))
    assert count_text_shuffles(hot_key_result_df) == 1


@pytest.mark.parametrize("job", [records.records_to_jsonl, records.records_to_csv])
def test_large_exports_shuffle_record_text_once(
    spark, odd_dir, monkeypatch, as_on_a_cluster, job
):
    shuffle_counts = []
    original_stage = records.stage
    original_writer = ExportFolder._writer
    monkeypatch.setattr(
        records,
        "stage",
        lambda df: shuffle_counts.append(count_text_shuffles(df)) or original_stage(df),
    )
    monkeypatch.setattr(
        ExportFolder,
        "_writer",
        lambda *args: shuffle_counts.append(count_text_shuffles(args[1]))
        or original_writer(*args),
    )
    job(spark, odd_dir)
    assert sum(shuffle_counts) == 1


def test_hot_key_is_split_into_blocks_within_one_minute(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_GROUP_ROWS", 1000)
    position_exprs = (
        "1L AS run_id",
        "id DIV 10 AS page_no",
        "id % 10 AS pos",
        "TIMESTAMP_NTZ'2026-01-01' AS fetched_at",
    )
    landed_df = spark.range(5000).selectExpr(
        *position_exprs,
        "1L AS account_id",
        "'jobs' AS entity",
        """'{"id":0}' AS record""",
    )
    observations_df, ordering = order_observations(landed_df)
    block_sizes = [
        row["count"]
        for row in observations_df.groupBy(ordering.block).count().collect()
    ]
    assert sum(block_sizes) == 5000 and max(block_sizes) < 500


@pytest.mark.parametrize(
    "record_id",
    ["id DIV 4", "IF(id % 4 = 0, -1, id DIV 4)"],
    ids=["even", "one hot record"],
)
def test_sort_partition_size_stays_bounded_as_observations_grow(
    spark, monkeypatch, record_id
):
    monkeypatch.setattr(joins, "HOT_GROUP_ROWS", 200)
    monkeypatch.setattr(joins, "TASK_BYTES", 2**19)
    position_exprs = (
        "1L AS run_id",
        "id DIV 10 AS page_no",
        "id % 10 AS pos",
        "TIMESTAMP_NTZ'2026-01-01' AS fetched_at",
    )
    record_expr = (
        f"to_json(struct({record_id} AS id, repeat('x', 1000) AS note)) AS record"
    )
    for num_rows in (4000, 20000):
        landed_df = spark.range(num_rows).selectExpr(
            *position_exprs, "1L AS account_id", "'jobs' AS entity", record_expr
        )
        observations_df, _ = order_observations(storage.stage(landed_df))
        sizes_df = observations_df.selectExpr(
            "spark_partition_id() AS task", "1 AS rows", "octet_length(record) AS bytes"
        )
        _, row_counts, partition_bytes = zip(
            *sizes_df.groupBy("task").sum("rows", "bytes").collect()
        )
        assert (
            sum(row_counts) == num_rows and max(partition_bytes) < 2 * joins.TASK_BYTES
        )
