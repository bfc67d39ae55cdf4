import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, spark_partition_id

from pagelift.operators import graphs, joins, walk
from pagelift.operators.joins import attach
from pagelift.operators.ordering import OrderedGroups
from tests.support.compare import assert_same_rows, collect_rows


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where 50% of rows have key 0 and 10% have a null key."""
    return spark.range(4000).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 <> 1 THEN id END AS key"
    )


@pytest.fixture
def facts(spark):
    return spark.range(3000).selectExpr("id AS key", "string(id) AS fact")


@pytest.fixture
def nothing_is_small(monkeypatch, set_conf):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    monkeypatch.setattr(joins, "HOT_GROUP_ROWS", 20)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(skewed, facts, nothing_is_small, how):
    assert_same_rows(
        attach(skewed, facts, ["key"], how),
        collect_rows(skewed.join(facts, "key", how)),
    )


def test_hot_key_is_distributed_across_partitions(skewed, facts, nothing_is_small):
    def get_max_partition_rows(joined_df):
        return max(
            row["count"]
            for row in joined_df.select(spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
            .collect()
        )

    assert get_max_partition_rows(skewed.join(facts, "key", "left")) > 2000
    assert get_max_partition_rows(attach(skewed, facts, ["key"], "left")) < 800


def test_expensive_join_input_is_computed_once(skewed, facts, nothing_is_small):
    joined_df = attach(skewed.groupBy("key").count(), facts, ["key"])
    assert "count(1)" not in joined_df._jdf.queryExecution().executedPlan().toString()
    assert joined_df.where("key = 0").first()["count"] == 2000


def test_lookup_size_includes_string_and_array_columns(spark):
    wide_df = spark.range(100).selectExpr(
        "id", "repeat('x', 1000) AS text", "array_repeat('y', 500) AS items"
    )
    assert joins.Lookup.of(wide_df).size_bytes > 100 * (1000 + 500 * 8)


@pytest.mark.parametrize("block", [None, "block"])
def test_running_aggregates_carry_across_blocks(spark, block):
    rng = random.Random(1)
    positions = sorted(rng.sample(range(200), 60))
    values = [rng.choice([None, None, None, 1, 5]) for _ in positions]
    data = [
        (key, position, position // 7 if key == "cut" else None, value)
        for key in ("cut", "whole")
        for position, value in zip(positions, values)
    ]
    df = spark.createDataFrame(data, "key string, place int, block int, value int")
    ordering = OrderedGroups(["key"], ["place"], block)
    result_df = ordering.with_last_before(
        ordering.with_sums_before(df, total=col("value")), "last", col("value")
    )

    running_totals = [0, *accumulate(value or 0 for value in values)]
    last_values = [None, *accumulate(values, lambda acc, value: value or acc)]
    assert_same_rows(
        result_df.select("place", "total", "last"),
        2 * list(zip(positions, running_totals, last_values)),
    )


@pytest.mark.parametrize("pages_per_block", [2, 4096])
def test_pagination_stops_at_same_point_as_sequential_client(
    spark, monkeypatch, pages_per_block
):
    monkeypatch.setattr(walk, "PAGES_PER_BLOCK", pages_per_block)
    scenarios = {
        "short page hides later failure": (
            None,
            ["[1,2]", "[3]", "[5,6]", 500],
            "short",
            "123",
        ),
        "empty page": (None, ["[1,2]", "[]", "[5,6]"], "short", "12"),
        "unknown shape": (None, ["[1,2]", '{"error":"x"}'], "short", "12"),
        "http error": (None, ["[1,2]", 500, "[5]"], "failed", "12"),
        "not json": (None, ["[1,2]", "<html>"], "failed", "12"),
        "gap": (None, ["[1,2]", "[3,4]", None, None, "[9]"], "missing", "1234"),
        "no first page": (None, [None, "[3]"], "missing", ""),
        "cap hides failure": (2, ["[1,2]", 500], "cap", "12"),
        "cap cuts over-full page": (4, ["[1,2,3]", "[3,4,5]", "[5]"], "cap", "1233"),
        "short page reaches cap": (3, ["[1,2]", "[3]"], "short", "123"),
        "cap of nothing": (-1, [401], "cap", ""),
    }
    data = [
        (
            name,
            max_records,
            page_no,
            2,
            *((response, "{}") if isinstance(response, int) else (200, response)),
        )
        for name, (max_records, responses, _, _) in scenarios.items()
        for page_no, response in enumerate(responses)
        if response
    ]
    pages_df = spark.createDataFrame(
        data * 2,
        "name string, max_records bigint, page_no bigint, take int, status int, body string",
    )
    pagination_df = walk.walk_pages(
        walk.compute_page_stats(pages_df, "name", "max_records", "body"), ["name"]
    )

    expected_summaries = [
        (name, stop_reason, len(records))
        for name, (_, _, stop_reason, records) in scenarios.items()
    ]
    expected_elements = [
        (name, *element)
        for name, scenario in scenarios.items()
        for element in enumerate(scenario[3])
    ]
    assert_same_rows(
        walk.summarize_walks(pagination_df, ["name"]).select(
            "name", "ending", "elements_kept"
        ),
        expected_summaries,
    )
    assert_same_rows(
        walk.extract_kept_elements(pagination_df).select("name", "seq_no", "record"),
        expected_elements,
    )


def get_estimated_bytes(df):
    """Return the optimizer's size estimate. If it grows with every iteration, planning stalls on long chains."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def test_resolve_hierarchy_handles_long_chains_and_detects_cycles(spark):
    chain = [(1, f"n{i}", f"n{i - 1}" if i else None) for i in range(1030)]
    cycles = [(1, f"l{i}", f"l{(i + 1) % 7}") for i in range(7)] + [
        (1, "below", "l3"),
        (1, "self", "self"),
    ]
    orphans = [(2, "n1", "n0"), (2, "n2", "n1")]
    nodes_df = spark.createDataFrame(
        chain + cycles + orphans, "scope int, node string, parent string"
    )
    result_df = graphs.resolve_hierarchy(nodes_df, "scope")
    assert get_estimated_bytes(result_df) < 10**9
    assert_same_rows(
        result_df,
        [(1, f"n{i}", "rooted", "n0", i) for i in range(1030)]
        + [(1, node, "cyclic", None, None) for _, node, _ in cycles]
        + [(2, "n1", "orphaned", "n1", 0), (2, "n2", "orphaned", "n1", 1)],
    )


def test_connected_components_in_single_task_and_distributed_modes(spark, monkeypatch):
    monkeypatch.setattr(graphs, "TASK_LINKS", 100)
    rng = random.Random(2)
    nodes = rng.sample([str(i) for i in range(400)], 400)
    paths = [
        ("large", nodes[:300]),
        ("large", nodes[300:320]),
        ("small", nodes[250:340]),
        ("small", ["🔧", "\uffff", "é"]),
    ]
    edges = [
        (scope, *pair)
        for scope, path in paths
        for pair in zip(path, [*path[1:], path[1]])
    ]
    result_df = graphs.connected_components(
        spark.createDataFrame(edges, "scope string, a string, b string"), "scope"
    )

    component_by_node = {
        (scope, node): component for scope, node, component in collect_rows(result_df)
    }
    for scope, path in paths:
        [component] = {component_by_node.get((scope, node), node) for node in path}
        assert component in path


def test_lookup_size_includes_binary_columns(spark):
    assert (
        joins.Lookup.of(
            spark.range(3).selectExpr("binary(repeat('x', 10000)) AS data")
        ).size_bytes
        > 30_000
    )
