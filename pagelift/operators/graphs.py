"""Hierarchy resolution and connected components for graphs of any depth, in a logarithmic number of iterations.

Nodes are strings that are unique within a ``scope`` column, such as record ids within an account. Each iteration is
staged to shared storage, and its joins use the skew-aware :func:`attach`, because most nodes may point to one root.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from pagelift.operators.joins import Lookup, attach
from pagelift.storage import stage

# A scope with at most this many edges is processed in a single task.
TASK_LINKS = 500_000


def resolve_hierarchy(nodes_df: DataFrame, scope: str) -> DataFrame:
    """Resolve the topmost ancestor and depth of every ``node`` by following ``parent``.

    ``chain`` is ``rooted`` if the path ends at a node whose parent is null, ``orphaned`` if it ends at one whose parent
    does not exist, and ``cyclic`` if it never ends. ``top`` is the last node on the path and ``depth`` is the number
    of hops; both are null for ``cyclic``.

    Uses pointer jumping, which doubles the distance covered in each iteration. Depths along a path are contiguous,
    so once an iteration resolves no nodes, all remaining nodes are in a cycle or lead to one.
    """
    node_lookup = Lookup.of(nodes_df.select(scope, "node", "parent"))
    parents = node_lookup.select(scope, "node AS parent", "true AS has_parent")
    pointers_df = attach(
        node_lookup.rows, parents, [scope, "parent"], "left"
    ).selectExpr(
        scope,
        "node",
        "IF(has_parent, parent, node) AS top",
        "IF(has_parent, 1L, 0L) AS depth",
        "CASE WHEN parent IS NULL THEN 'rooted' WHEN has_parent IS NULL THEN 'orphaned' END AS chain",
    )
    unresolved_count = None
    resolved_df = pointers_df.limit(0)
    size_bytes = 0
    while True:
        # Rewrite only the nodes that were unresolved after the previous iteration.
        updated = Lookup.of(
            pointers_df, stage, climbing=expr("count_if(chain IS NULL)")
        )
        size_bytes += updated.size_bytes
        state = Lookup(updated.rows.unionByName(resolved_df), size_bytes, {})
        if updated.observed["climbing"] in (0, unresolved_count):
            break
        unresolved_count = updated.observed["climbing"]
        resolved_df = resolved_df.unionByName(updated.rows.where("chain IS NOT NULL"))
        targets = state.select(
            scope,
            "node AS top",
            "top AS next_top",
            "depth AS more_depth",
            "chain AS next_chain",
        )
        pointers_df = attach(
            updated.rows.where("chain IS NULL"), targets, [scope, "top"]
        ).selectExpr(
            scope,
            "node",
            "next_top AS top",
            "depth + more_depth AS depth",
            "next_chain AS chain",
        )
    return state.rows.selectExpr(
        scope,
        "node",
        "coalesce(chain, 'cyclic') AS chain",
        "IF(chain IS NULL, NULL, top) AS top",
        "IF(chain IS NULL, NULL, depth) AS depth",
    )


def connected_components(edges_df: DataFrame, scope: str, seed: int = 0) -> DataFrame:
    """Assign each ``node`` to a connected ``component``, given edges between nodes ``a`` and ``b``.

    A component is identified by one of its nodes. A node missing from the result is its own component id.

    Small scopes, which are the vast majority, are solved in a single shuffle. Large scopes are reduced until they are
    small by randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the node with the lowest
    hash among itself and its neighbours, which removes a constant fraction of the nodes per iteration.
    """
    canonical_df = edges_df.where("a <> b").selectExpr(
        scope, "least(a, b) AS a", "greatest(a, b) AS b"
    )
    edges_df = stage(canonical_df.distinct())
    large_scopes = Lookup.of(
        edges_df.groupBy(scope).count().where(f"count > {TASK_LINKS}").select(scope),
        scopes=count("*"),
    )
    if not large_scopes.observed["scopes"]:
        return _union_find_components(edges_df, scope)

    large_edges_df = attach(edges_df, large_scopes, [scope], "left_semi")
    representative_sql = (
        f"min_by(candidate, struct(xxhash64(candidate, {seed}), candidate)) AS head"
    )
    candidates_df = large_edges_df.selectExpr(
        scope, "stack(4, a, a, a, b, b, a, b, b) AS (node, candidate)"
    )
    representatives = Lookup.of(
        candidates_df.groupBy(scope, "node").agg(expr(representative_sql))
    )
    contracted_df = large_edges_df
    for endpoint in ("a", "b"):
        joined_df = attach(
            contracted_df,
            representatives.select(scope, f"node AS {endpoint}", "head"),
            [scope, endpoint],
        )
        contracted_df = joined_df.drop(endpoint).withColumnRenamed("head", endpoint)

    contracted_components_df = connected_components(
        contracted_df, scope, seed + 1
    ).withColumnRenamed("node", "head")
    node_components_df = attach(
        representatives.rows, contracted_components_df, [scope, "head"], "left"
    )
    return _union_find_components(
        attach(edges_df, large_scopes, [scope], "left_anti"), scope
    ).unionByName(
        node_components_df.selectExpr(
            scope, "node", "coalesce(component, head) AS component"
        )
    )


def _union_find_components(edges_df: DataFrame, scope: str) -> DataFrame:
    """Compute connected components with union-find. Each scope's edges must fit in a single task."""

    def compute_components(table: pa.Table) -> pa.Table:
        parents: dict[str, str] = {}

        def find(node: str) -> str:
            path = []
            while node in parents:
                path.append(node)
                node = parents[node]
            parents.update(dict.fromkeys(path, node))
            return node

        for a, b in zip(table["a"].to_pylist(), table["b"].to_pylist()):
            if (root_a := find(a)) != (root_b := find(b)):
                parents[root_b] = root_a
        nodes = list(parents)
        return pa.table(
            {
                scope: table[scope][: len(nodes)],
                "node": nodes,
                "component": [find(node) for node in nodes],
            }
        )

    return edges_df.groupBy(scope).applyInArrow(
        compute_components,
        edges_df.selectExpr(scope, "a AS node", "b AS component").schema,
    )
