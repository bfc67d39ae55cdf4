from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagelift.llm import hilbert_blocks, vector_codes
from pagelift.llm.hilbert_blocks import split_into_blocks, hilbert_keys
from tests.llm import brute_force
from tests.llm.support import sort_rows, get_physical_plan, collect_sorted_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


@pytest.mark.parametrize("axes, bits", [(1, 4), (2, 5), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert len(set(keys)) == len(cells)
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


@settings(max_examples=100, deadline=None)
@given(
    st.integers(0, 2**32),
    st.integers(1, 400),
    st.integers(1, 5),
    st.sampled_from([1, 3, 13, 14, 29, 31, 55]),
)
def test_nearest_centroid_search_matches_brute_force(seed, num_points, num_dims, bits):
    rng = np.random.default_rng(seed)
    points, centroids = (
        rng.integers(-(2**bits), 2**bits, (num_rows, num_dims))
        for num_rows in (num_points, 20)
    )
    order, blocks = split_into_blocks(points)
    assert np.array_equal(
        np.concatenate([block.points for block in blocks]), points[order]
    )
    for block in blocks:
        distances = ((block.points.astype(object)[:, None] - centroids) ** 2).sum(
            axis=2
        )
        labels = distances.argmin(axis=1)
        assert [array.tolist() for array in block.nearest(centroids)] == [
            labels.tolist(),
            distances.min(axis=1).tolist(),
        ]
        totals = {
            label: [sum(labels == label), *block.points[labels == label].sum(axis=0)]
            for label in labels
        }
        assert (
            dict(zip(*(array.tolist() for array in block.totals(centroids)))) == totals
        )


def test_bounding_boxes_prune_most_distance_computations_for_clustered_points(
    monkeypatch,
):
    rng = np.random.default_rng(0)
    candidate_sets = []
    original_nearest = hilbert_blocks._nearest_among
    monkeypatch.setattr(
        hilbert_blocks,
        "_nearest_among",
        lambda *args: candidate_sets.append(args[2]) or original_nearest(*args),
    )
    centroids = rng.integers(-500, 500, (32, 16))
    _, blocks = split_into_blocks(
        centroids[rng.integers(0, 32, 60_000)] + rng.integers(-10, 10, (60_000, 16))
    )
    assert sum(block.totals(centroids)[1][:, 0].sum() for block in blocks) == 60_000
    assert (
        len(candidate_sets) < len(blocks) / 4
        and sum(map(len, candidate_sets)) < len(blocks) * len(centroids) / 5
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_product_quantization_matches_brute_force(spark, monkeypatch, partitions):
    monkeypatch.setattr(vector_codes, "RUN_SIZE", 3000)
    rng = np.random.default_rng(1)
    # Low cardinality produces many ties and unused centroids. About a third of the rows share one vector,
    # and the last vector is an outlier.
    vectors = [
        *(rng.integers(-2, 3, (500, 8)) / 1500).tolist(),
        *[[0.25] * 8] * 300,
        [1e6] + [0.0] * 7,
    ]
    vectors[1], vectors[2] = vectors[0], [-3e12] * 8
    valid_rows = [*enumerate(vectors, start=-5), (795, vectors[-1]), (None, [-1.0] * 8)]
    invalid_values = (None, float("nan"), float("inf"), float("-inf"))
    invalid_rows = [
        (-9, None),
        *((-8, [0.0] * 7 + [value]) for value in invalid_values),
    ]
    df = spark.createDataFrame(
        invalid_rows + valid_rows[::-1], VECTOR_SCHEMA
    ).repartition(partitions)

    codes, errors, expected_centroids = brute_force.product_quantize(
        [vector for _, vector in valid_rows], entries=16
    )
    codebooks = vector_codes.train(df, entries=16)
    assert codebooks.entries.tolist() == expected_centroids
    actual = collect_sorted_rows(
        vector_codes.encode(df, codebooks), "vec_id", "code", "error"
    )
    assert actual == sort_rows(zip((vec_id for vec_id, _ in valid_rows), codes, errors))


def test_small_set_of_variable_length_vectors_round_trips_with_zero_padding(spark):
    df = spark.createDataFrame(
        [(1, [0.5, -0.25, 1.0, 2.0, 3.0]), (1, [0.125]), (3, [])], VECTOR_SCHEMA
    )
    codebooks = vector_codes.train(df, parts=2)
    encoded_df = vector_codes.encode(df, codebooks)
    assert "Exchange" not in get_physical_plan(encoded_df)
    assert collect_sorted_rows(
        vector_codes.decode(encoded_df, codebooks), "code", "error", "decoded"
    ) == [
        (b"\0\0", 0, [0.125, 0, 0, 0, 0, 0]),
        (b"\1\1", 0, [0.5, -0.25, 1, 2, 3, 0]),
        (b"\2\0", 0, [0] * 6),
    ]
    invalid_codes_df = spark.createDataFrame(
        [(None,), (b"",), (b"\0\3",), (b"\0\0\0",)], "code binary"
    )
    assert (
        collect_sorted_rows(vector_codes.decode(invalid_codes_df, codebooks), "decoded")
        == [(None,)] * 4
    )


def test_empty_vectors_encode_to_zero_codes(spark):
    df = spark.createDataFrame([(1, []), (2, [])], VECTOR_SCHEMA)
    codebooks = vector_codes.train(df, iterations=1)
    assert codebooks.spelt() == ""
    assert (
        collect_sorted_rows(vector_codes.encode(df, codebooks), "code", "error")
        == [(bytes(4), 0)] * 2
    )


def test_train_rejects_components_too_large_to_sum_exactly(spark):
    with pytest.raises(ValueError, match="too large"):
        vector_codes.train(spark.createDataFrame([(1, [1e30] * 4)], VECTOR_SCHEMA))
