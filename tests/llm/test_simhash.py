import random

import numpy as np
import pytest

from pagelift.llm import simhash
from pagelift.llm.bk_tree import BkTree, hamming_distance
from pagelift.operators import joins
from tests.llm import brute_force
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)


def generate_clustered_fingerprints(count: int) -> list[int]:
    """Generate clusters and chains of distinct signed fingerprints, mostly by flipping a few bits of earlier ones."""
    rng = random.Random(1)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints.append(
            rng.getrandbits(64)
            if rng.random() < 0.1
            else rng.choice(fingerprints) ^ flip_mask
        )
    return np.unique(np.array(fingerprints, np.uint64)).view(np.int64).tolist()


@pytest.fixture(scope="module")
def documents():
    edited = [
        f"{generate_text(seed % 3, 900)} {generate_text(seed, seed)}"
        for seed in range(24)
    ]
    rows = list(
        enumerate(
            [
                *edited,
                *EDGE_CASE_TEXTS,
                generate_text(30, 40_000),
                generate_text(31, 50),
                generate_text(31, 50).upper(),
            ],
            start=-3,
        )
    )
    return (
        rows
        + rows[:5]
        + [
            (None, edited[1]),
            (None, generate_text(40, 60)),
            (None, generate_text(40, 60)),
            (5, generate_text(41, 60)),
        ]
    )


def test_groups_match_brute_force(spark, documents):
    hashes = {text: brute_force.simhash(text) for _, text in documents}
    components = brute_force.groups(
        hashes.values(), brute_force.find_near_duplicate_pairs(hashes.values(), 2)
    )
    assert len(set(components.values())) < len(components)

    def get_min_doc_id(text):
        ids = [
            i
            for i, other in documents
            if i is not None and components[hashes[other]] == components[hashes[text]]
        ]
        return min(ids, default=None)

    docs_df = spark.createDataFrame(documents, DOCUMENT_SCHEMA)
    expected = [
        (doc_id, f"{hashes[text]:016x}", get_min_doc_id(text))
        for doc_id, text in documents
    ]
    assert collect_sorted_rows(simhash.near_duplicate_groups(docs_df)) == sort_rows(
        expected
    )

    deduplicated = collect_sorted_rows(simhash.drop_near_duplicates(docs_df))
    assert sorted(components[hashes[text]] for _, text in deduplicated) == sorted(
        set(components.values())
    )
    assert all(doc_id == get_min_doc_id(text) for doc_id, text in deduplicated)


@pytest.mark.parametrize(
    ("radius", "broadcast_bytes"), [(0, 2**25), (2, 2**25), (3, 0)]
)
def test_splitting_shards_preserves_connected_components(
    spark, monkeypatch, radius, broadcast_bytes
):
    monkeypatch.setattr(simhash, "SHARD_FINGERPRINTS", 50)
    monkeypatch.setattr(simhash, "TREE_FINGERPRINTS", 20)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    hashes = generate_clustered_fingerprints(600)
    edges_df = simhash.find_near_duplicate_edges(
        spark.createDataFrame(zip(hashes), "fingerprint long"), len(hashes), radius
    )
    all_pairs = brute_force.find_near_duplicate_pairs(hashes, radius)
    assert brute_force.groups(hashes, edges_df.collect()) == brute_force.groups(
        hashes, all_pairs
    )


def test_dense_cluster_edge_count_is_bounded_by_indexed_fingerprints(spark):
    assert (
        simhash.find_near_duplicate_edges(
            spark.range(4096).selectExpr("id AS fingerprint"), 4096, 2
        ).count()
        < 3 * 4096
    )


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_tree_search_returns_exactly_the_nodes_within_radius(radius):
    hashes = np.array(generate_clustered_fingerprints(700))
    tree = BkTree.build(hashes[::2])
    assert (
        hamming_distance(tree.fingerprints, tree.fingerprints[tree.parents])
        == tree.distances
    ).all()
    assert len(set(zip(tree.parents, tree.distances))) == len(tree.parents)
    matches = sorted(
        pair
        for queries, nodes in tree.search(hashes, radius)
        for pair in zip(queries, nodes)
    )
    assert matches == sorted(
        zip(*np.nonzero(hamming_distance(hashes[:, None], tree.fingerprints) <= radius))
    )
