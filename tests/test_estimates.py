"""Check that approximate aggregations stay within their documented error bounds."""

from collections import Counter, defaultdict

import pytest

from pagelift.plans import estimates
from tests.support.brute_force import terms
from tests.support.brute_force.pages import get_pages_with_latency
from tests.support.compare import collect_rows
from tests.support.tables import Tables


@pytest.fixture(scope="module", params=["odd", "sf0.1"])
def data_dir(request, odd_dir, test_data):
    return odd_dir if request.param == "odd" else str(test_data / request.param)


@pytest.fixture(scope="module")
def landed(data_dir):
    return terms.landed(Tables(data_dir))


@pytest.fixture(scope="module")
def value_counts(landed):
    counts = defaultdict(Counter)
    for row in landed:
        for key, value in row.value.items():
            if value is not None:
                counts[row.entity, key][terms.text(row.value, key)] += 1
    return counts


def is_near(estimate, exact):
    return estimate >= 1 and abs(estimate - exact) <= max(0.05 * exact, 2)


def test_field_cardinality(spark, data_dir, value_counts):
    actual = {
        row[:2]: row[2]
        for row in collect_rows(estimates.approx_field_cardinality(spark, data_dir))
    }
    assert actual.keys() == value_counts.keys()
    assert all(
        is_near(actual[key], len(values)) for key, values in value_counts.items()
    )


def test_extraction_coverage(spark, data_dir, landed):
    daily_ids = defaultdict(set)
    for row in landed:
        if row.record_id:
            daily_ids[row.entity, row.fetched_at.date()].add(
                (row.account_id, row.record_id)
            )
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(estimates.approx_extraction_coverage(spark, data_dir))
    }
    assert actual.keys() == daily_ids.keys()
    cumulative_ids = defaultdict(set)
    for entity, day in sorted(daily_ids):
        cumulative_ids[entity] |= daily_ids[entity, day]
        assert all(
            map(
                is_near,
                actual[entity, day],
                (len(daily_ids[entity, day]), len(cumulative_ids[entity])),
            )
        )


def test_frequent_values(spark, data_dir, value_counts):
    actual = {
        row[:3]: row[3:]
        for row in collect_rows(estimates.approx_frequent_values(spark, data_dir))
    }
    totals = {key: values.total() for key, values in value_counts.items()}
    frequent_values = {
        (*key, text)
        for key, values in value_counts.items()
        for text, n in values.items()
        if n >= 0.05 * totals[key]
    }
    assert frequent_values <= actual.keys()
    for (*key, text), (approx_count, non_null_count) in actual.items():
        exact_count = value_counts[*key][text]
        assert (
            non_null_count == totals[*key]
            and exact_count >= 0.04 * non_null_count
            and abs(approx_count - exact_count) <= 0.01 * non_null_count
        )


def test_latency_quantiles(spark, data_dir):
    groups = terms.group_by(get_pages_with_latency(Tables(data_dir)), "entity", "take")
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(estimates.approx_latency_quantiles(spark, data_dir))
    }
    assert actual.keys() == groups.keys()
    for key, (page_count, *quantiles) in actual.items():
        latencies = [page.elapsed_ms for page in groups[key]]
        assert (
            page_count == len(latencies)
            and quantiles == sorted(quantiles)
            and set(quantiles) <= set(latencies)
        )
        for probability, value in zip((0.5, 0.95, 0.99), quantiles):
            assert (
                sum(latency < value for latency in latencies) / page_count
                <= probability + 0.005
            )
            assert (
                sum(latency <= value for latency in latencies) / page_count
                >= probability - 0.005
            )
