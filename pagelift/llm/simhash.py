"""Group near-duplicate documents using SimHash fingerprints indexed in sharded BK-trees.

Fingerprints within Hamming distance ``r`` match on at least one of ``r + 1`` bands, so each is assigned to one shard
per band and queried only against those shards. Fingerprints are deduplicated first, however many documents share them.
"""

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    lower,
    lpad,
    pmod,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from pagelift.llm.batches import with_arrow_columns
from pagelift.llm.bk_tree import BkTree
from pagelift.llm.documents import (
    DOCUMENT_KEY,
    key_columns,
    pack_documents,
    text_or_empty,
)
from pagelift.llm.sparse_join import attach_sparse
from pagelift.operators.graphs import connected_components
from pagelift.operators.joins import Lookup, attach
from pagelift.storage import observed, stage

SHARD_FINGERPRINTS = 1024
# Near duplicates can skew shard sizes. Shards larger than this are split across several trees.
TREE_FINGERPRINTS = 16_384
_HASH_SEED = 42
_SHINGLES_PER_BATCH = 2**15


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for each row of ``docs``.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, and ``component_id`` is the smallest
    ``doc_id`` in the connected component. Null texts and texts without words get fingerprint zero, which is matched
    like any other. Duplicate rows are preserved. ``component_id`` is null only if every ID in the component is null.
    Texts are never truncated, other columns are ignored regardless of name, and empty input produces empty output.
    """
    return _assign_groups(docs, shingle_words, max_distance).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per group from :func:`near_duplicate_groups`: one with the smallest ``doc_id``, unchanged.

    The other rows are filtered out within their partitions. A group's representative is shuffled for deduplication
    only if it occurs more than once.
    """
    is_leader = bool_or(_document_rank() == col("leader")).alias("wins")
    key_stats = (
        _assign_groups(docs, shingle_words, max_distance)
        .groupBy(*DOCUMENT_KEY)
        .agg(is_leader, F.count("*").alias("rows"))
    )
    duplicates = Lookup.of(
        key_stats.where("NOT wins OR rows > 1"),
        stage,
        repeated_winners=count_if("wins"),
    )
    deduplicated = attach_sparse(
        pack_documents(docs),
        duplicates.rows.select(*DOCUMENT_KEY),
        DOCUMENT_KEY,
        "left_anti",
    )
    if duplicates.observed["repeated_winners"]:
        duplicate_leaders = attach_sparse(
            pack_documents(docs),
            duplicates.rows.where("wins").select(*DOCUMENT_KEY),
            DOCUMENT_KEY,
            "left_semi",
        )
        deduplicated = deduplicated.unionByName(
            duplicate_leaders.dropDuplicates(DOCUMENT_KEY)
        )
    return deduplicated.select("document.*")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of ``text`` as a signed integer: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. A text with too few words forms a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _SHINGLES_PER_BATCH):
        shifted_words = (
            words[start + shift : start + shift + _SHINGLES_PER_BATCH]
            for shift in range(width)
        )
        hashes = b"".join(
            map(
                xxhash.xxh64_digest,
                map(b" ".join, zip(*shifted_words)),
                repeat(_HASH_SEED),
            )
        )
        bit_counts += (
            np.unpackbits(np.frombuffer(hashes, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def _document_rank() -> Column:
    """Return the sort key for documents within a group, with null IDs last."""
    return struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_key")


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each document's key, ID, fingerprint and ``leader`` (its group's minimum rank), scanning texts once."""
    if shingle_words < 1 or not 0 <= max_distance < 64:
        raise ValueError(
            "shingle_words must be positive, and max_distance between 0 and 63."
        )

    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [[fingerprint(text, shingle_words) for text in texts.to_pylist()]]

    texts = docs.select(*key_columns(), "doc_id", "text")
    hashed_docs = with_arrow_columns(
        texts,
        [text_or_empty().cast("binary")],
        "fingerprint long",
        compute_fingerprints,
    )
    hashed_docs = stage(hashed_docs.drop("text"))
    by_fingerprint = hashed_docs.groupBy("fingerprint").agg(
        F.min(_document_rank()).alias("leader"), F.count("*").alias("copies")
    )
    distinct, metrics = observed(stage, by_fingerprint, fingerprints=F.count("*"))

    edges = find_near_duplicate_edges(
        distinct.select("fingerprint"), metrics["fingerprints"], max_distance
    )
    components = connected_components(
        edges.withColumn("corpus", lit(0)), "corpus"
    ).selectExpr("node AS fingerprint", "component")
    # A component's ID is one of its nodes, which may have no row of its own.
    members = components.selectExpr(
        "explode(array(fingerprint, component)) AS fingerprint", "component"
    ).distinct()
    duplicates = attach(distinct, members, ["fingerprint"], "left").where(
        "copies > 1 OR component IS NOT NULL"
    )
    duplicates = duplicates.withColumn(
        "component", coalesce("component", "fingerprint")
    )
    component_leaders = duplicates.groupBy("component").agg(
        F.min("leader").alias("leader")
    )
    leaders = attach(
        duplicates.select("fingerprint", "component"), component_leaders, ["component"]
    ).drop("component")
    return attach(hashed_docs, leaders, ["fingerprint"], "left").withColumn(
        "leader", coalesce("leader", _document_rank())
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, count: int, max_distance: int
) -> DataFrame:
    """Return edges (``a``, ``b``) that form the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` holds ``count`` distinct values. The trees are built on executors and their size is measured. A
    small forest is broadcast; otherwise the trees are shuffle-joined to their query fingerprints. Each task returns a
    spanning forest of its matches rather than every matching pair.
    """

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                queries, *tree = (cell.values.to_numpy() for cell in row)
                yield pa.record_batch(
                    _find_spanning_edges(BkTree(*tree), queries, max_distance),
                    names=["a", "b"],
                )

    forest = Lookup.of(_build_forest(fingerprints, count, max_distance), stage)
    # Distance is symmetric, so a tree's fingerprints only need to probe that tree and earlier ones in the same shard.
    probes = forest.rows.selectExpr(
        "shard", "explode(sequence(0L, tree)) AS tree", "nodes AS queries"
    )
    search_inputs = attach(probes, forest, ["shard", "tree"]).select(
        "queries", "nodes", "parents", "distances"
    )
    return search_inputs.mapInArrow(search_trees, "a long, b long")


def _build_forest(fingerprints: DataFrame, count: int, max_distance: int) -> DataFrame:
    """Build the BK-trees, returning one row per tree with ``shard``, ``tree`` and the :class:`BkTree` arrays."""

    def build_trees(node_lists: pa.Array) -> list[list[np.ndarray]]:
        trees = [BkTree.build(nodes.values.to_numpy()) for nodes in node_lists]
        return [[tree.parents for tree in trees], [tree.distances for tree in trees]]

    n_bands = max_distance + 1
    shards_per_band = max(1, math.ceil(count / SHARD_FINGERPRINTS))
    shard_ids = []
    for band in range(n_bands):
        low = 64 * band // n_bands
        high = 64 * (band + 1) // n_bands
        band_bits = shiftrightunsigned(
            shiftleft("fingerprint", 64 - high), 64 - high + low
        )
        shard_ids.append(
            pmod(xxhash64(band_bits), lit(shards_per_band)) * n_bands + band
        )
    sharded = fingerprints.select(
        "fingerprint", explode(array(*shard_ids)).alias("shard")
    )

    tree_counts = sharded.groupBy("shard").agg(
        ceil(F.count("*") / TREE_FINGERPRINTS).alias("trees")
    )
    with_tree_counts = attach(
        sharded, tree_counts.where("trees > 1"), ["shard"], "left"
    )
    by_tree = with_tree_counts.groupBy(
        "shard", expr("pmod(xxhash64(fingerprint), coalesce(trees, 1)) AS tree")
    )
    nodes = by_tree.agg(sort_array(collect_list("fingerprint")).alias("nodes"))
    return with_arrow_columns(
        nodes,
        [col("nodes")],
        "parents array<int>, distances array<tinyint>",
        build_trees,
    )


def _find_spanning_edges(
    tree: BkTree, queries: np.ndarray, radius: int
) -> list[np.ndarray]:
    """Run union-find over the search matches and link each fingerprint to the smallest one in its component."""
    values, value_indices = np.unique(
        np.concatenate([queries, tree.fingerprints]), return_inverse=True
    )
    roots = np.arange(len(values))
    for query_indices, node_indices in tree.search(queries, radius):
        a = roots[value_indices[query_indices]]
        b = roots[value_indices[len(queries) + node_indices]]
        while (unmerged := a != b).any():
            np.minimum.at(roots, np.maximum(a, b)[unmerged], np.minimum(a, b)[unmerged])
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
            a, b = roots[a[unmerged]], roots[b[unmerged]]
    has_parent = roots != np.arange(len(values))
    return [values[roots[has_parent]], values[has_parent]]
