from datetime import datetime

import numpy as np
import pytest

from pagelift.models import classifier, contact_match, failure_risk, latency
from pagelift.sources.tables import read_table
from tests.support.brute_force import terms
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import Tables, append_rows

PAST = datetime(2026, 3, 9, 23, 59, 59)
LATER = datetime(2026, 3, 10)


def append_pages(data_dir, pages):
    """Append ``api_pages`` rows built from (entity, take, skip, status, elapsed_ms, fetched_at) tuples."""
    rows = [
        (
            1,
            1,
            entity,
            page_no,
            skip,
            take,
            "url",
            status,
            True,
            "[]",
            elapsed_ms,
            fetched_at,
            fetched_at,
        )
        for page_no, (entity, take, skip, status, elapsed_ms, fetched_at) in enumerate(
            pages
        )
    ]
    append_rows(data_dir, "api_pages", rows)


def test_latency_fit_is_exact_and_null_for_collinear_or_insufficient_data(
    spark, tmp_path
):
    points = {
        "plane": [
            (take, skip) for take in (10, 50, 100) for skip in (0, 100, 5000, 900_000)
        ],
        "line": [(3 * step, 10**12 + 7 * step) for step in range(12)],
        "few": [(take, take * take) for take in range(9)],
    }
    append_pages(
        tmp_path,
        [
            (name, t, s, 200, 40 + 2 * t + s % 10**6 // 100, PAST)
            for name in points
            for t, s in points[name]
        ],
    )
    expected = [
        ("plane", 12, 40.0, 2.0, 0.01, 0.0),
        ("line", 12, *[None] * 4),
        ("few", 9, *[None] * 4),
    ]
    assert_same_rows(latency.learn_page_latency(spark, tmp_path), expected)


def test_failure_risk_ranks_held_out_failures_above_successes(
    spark, test_data, tmp_path
):
    scored_rows = collect_rows(
        failure_risk.learn_page_failure_risk(spark, test_data / "sf0.1", tmp_path)
    )
    holdout_pages = [
        page
        for page in Tables(test_data / "sf0.1").api_pages
        if page.fetched_at >= LATER
    ]
    assert_same_rows(
        [row[:3] for row in scored_rows],
        [(page.run_id, page.page_no, terms.fails(page)) for page in holdout_pages],
    )
    failure_scores, success_scores = (
        np.array([risk for _, _, label, risk in scored_rows if label == target])
        for target in (True, False)
    )
    assert (np.sign(failure_scores[:, None] - success_scores).mean() + 1) / 2 >= 0.65

    request_rows = [
        ("never seen", 100, 0, datetime(2026, 5, 1, hour)) for hour in (2, 10)
    ]
    requests_df = spark.createDataFrame(
        request_rows, "entity string, take int, skip bigint, fetched_at timestamp_ntz"
    )
    night, day = failure_risk.score_requests(
        classifier.load_model(spark, f"{tmp_path}/model"), requests_df
    ).collect()
    assert 1 > night.risk > day.risk > 0


@pytest.mark.parametrize(
    "past_statuses, risk", [([], 0.0), ([200, 200], 0.0), ([500, None], 1.0)]
)
def test_risk_falls_back_to_failure_rate_without_both_classes(
    spark, tmp_path, past_statuses, risk
):
    holdout_pages = [("jobs", 5, 0, status, 1, LATER) for status in (200, 500)]
    append_pages(
        tmp_path,
        holdout_pages + [("jobs", -1, 0, status, 1, PAST) for status in past_statuses],
    )
    assert_same_rows(
        failure_risk.learn_page_failure_risk(spark, tmp_path),
        [(1, 0, False, risk), (1, 1, True, risk)],
    )


def test_contact_match_meets_f1_threshold_on_held_out_pairs(spark, test_data):
    labelled_rows = [
        row
        for row in collect_rows(
            contact_match.learn_contact_match(spark, test_data / "sf0.1")
        )
        if row[1] is not None
    ]
    assert all(pair_id % 5 == 0 for pair_id, _, _ in labelled_rows)
    true_positives = sum(label and score >= 0.5 for _, label, score in labelled_rows)
    assert (
        2
        * true_positives
        / sum(label + (score >= 0.5) for _, label, score in labelled_rows)
        >= 0.8
    )


def test_contact_match_scores_are_symmetric_on_edge_cases(spark, odd_dir, tmp_path):
    scores = {
        pair_id: score
        for pair_id, _, score in collect_rows(
            contact_match.learn_contact_match(spark, odd_dir, tmp_path)
        )
    }
    contacts = terms.get_latest_records(Tables(odd_dir), "contacts")
    pairs = [
        p
        for p in Tables(odd_dir).contact_pairs
        if all(
            (p.account_id, "contacts", contact_id) in contacts for contact_id in p[2:4]
        )
    ]
    assert scores.keys() == {
        pair.pair_id
        for pair in pairs
        if pair.same_person is None or pair.pair_id % 5 == 0
    }
    assert all(0 <= score <= 1 for score in scores.values())

    swapped_df = read_table(spark, odd_dir, "contact_pairs").toDF(
        "pair_id", "account_id", "right_id", "left_id", "same_person"
    )
    features_df = contact_match.build_pair_features(
        swapped_df, read_table(spark, odd_dir, "landed_records")
    )
    rescored_df = contact_match.score_pairs(
        classifier.load_model(spark, f"{tmp_path}/model"), features_df
    )
    assert scores.items() <= set(collect_rows(rescored_df.select("pair_id", "score")))
