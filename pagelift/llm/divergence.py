"""Measure term distribution divergence between the sources of a language, and find each source's distinctive terms."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from pagelift.llm.batches import ddl_to_arrow_schema, lengths
from pagelift.llm.term_counts import GROUP_KEY, TermCounts, count_terms
from pagelift.operators.joins import attach
from pagelift.storage import stage

#: Approximate number of sources per block. Each task compares two blocks on one shard of terms.
SOURCES_PER_BLOCK = 32

_COMPARISON_SCHEMA = "lang string, source string, part string, item string, value long"


def audit_sources(
    docs: DataFrame, min_documents: int = 3, top_terms: int = 200
) -> DataFrame:
    """Compare the terms in the ``text`` of each ``lang`` and ``source`` with the other sources and the whole language.

    A language's vocabulary is the ``V`` terms found in at least ``min_documents`` of its rows (see
    :func:`count_terms`). In a source or language with ``N`` occurrences of these terms, a term that occurs ``n`` times
    has the smoothed frequency ``p = 1 + floor(10**9 * (n + 1) / (N + V))``. Its chi-squared divergence from another
    frequency ``q`` is ``floor((p - q)**2 / q)``. All arithmetic is exact. The result has ``lang``, ``source``,
    ``part``, ``item``, ``value`` and ``rank``:

    - part ``pair``: the divergence from each other source of the language, summed over the vocabulary
    - part ``term``: the ``top_terms`` most divergent terms that the source uses more often than its language does

    ``rank`` starts at 1 and orders by descending value, breaking ties by the UTF-8 bytes of ``item``. Null texts,
    languages and sources are treated as empty. A source without terms still gets pair rows, with value 0 if the
    vocabulary is empty. Texts are never truncated, duplicate rows are each counted, other columns are ignored
    regardless of name, and empty input returns no rows.
    """
    comparisons = stage(_compare_sources(count_terms(docs, min_documents), top_terms))
    pairs = (
        comparisons.where("part = 'pair'")
        .groupBy(*GROUP_KEY, "part", "item")
        .agg(F.sum("value").alias("value"))
    )
    rank = row_number().over(
        Window.partitionBy(*GROUP_KEY).orderBy(desc("value"), "item")
    )
    terms = (
        comparisons.where("part = 'term'")
        .withColumn("rank", rank)
        .where(col("rank") <= top_terms)
    )
    return pairs.withColumn("rank", rank).unionByName(terms)


def smoothed_frequencies(counts: np.ndarray, totals: np.ndarray | int) -> np.ndarray:
    """Compute ``1 + floor(10**9 * (counts + 1) / totals)``.

    Uses long division to avoid 64-bit overflow for up to 10**15 occurrences.
    """
    quotients, remainders = 0, counts + 1
    for _ in range(3):
        digits, remainders = np.divmod(1000 * remainders, totals)
        quotients = 1000 * quotients + digits
    return quotients + 1


def _compare_sources(counts: TermCounts, top_terms: int) -> DataFrame:
    """Compute, per shard, the partial divergence of every source pair and the top terms of every source.

    The work is split into tiles, each covering one shard and the sources of a ``low`` and a ``high`` block. No task
    holds a whole vocabulary or all sources, and task size is independent of source size.
    """
    schema = ddl_to_arrow_schema(_COMPARISON_SCHEMA)

    def compare_tile(key: tuple, source_counts: pa.Table, shard: pa.Table) -> pa.Table:
        lang, _, low, high = (value.as_py() for value in key)
        sources = source_counts["source"].combine_chunks()
        blocks = source_counts["block"].to_numpy()
        dense_counts = _to_dense_counts(
            source_counts, shard["size"][0].as_py() if len(shard) else 0
        )
        freqs = smoothed_frequencies(
            dense_counts, source_counts["mass"].to_numpy()[:, None]
        )

        def build_result(
            row: int, part: str, items: pa.Array, values: np.ndarray
        ) -> pa.Table:
            label_columns = (
                pa.repeat(label, len(items)) for label in (lang, sources[row], part)
            )
            return pa.table([*label_columns, items, values], schema)

        results = [schema.empty_table()]
        for row, source_freqs in enumerate(freqs):
            other_rows = np.flatnonzero(
                np.arange(len(blocks)) != row if low == high else blocks != blocks[row]
            )
            results.append(
                build_result(
                    row,
                    "pair",
                    sources.take(other_rows),
                    _divergence(source_freqs, freqs[other_rows]).sum(axis=1),
                )
            )
        if low == high and len(shard):
            terms = shard["keys"][0].values
            lang_freqs = smoothed_frequencies(
                shard["counts"][0].values.to_numpy(), shard["mass"][0].as_py()
            )
            for row, source_freqs in enumerate(freqs):
                term_indices = np.flatnonzero(
                    (dense_counts[row] > 0) & (source_freqs > lang_freqs)
                )
                divergences = _divergence(
                    source_freqs[term_indices], lang_freqs[term_indices]
                )
                is_top = divergences >= np.sort(divergences)[-top_terms:].min(
                    initial=np.iinfo(np.int64).max
                )
                top_with_ties = build_result(
                    row, "term", terms.take(term_indices[is_top]), divergences[is_top]
                )
                results.append(
                    top_with_ties.sort_by(
                        [("value", "descending"), ("item", "ascending")]
                    )[:top_terms]
                )
        return pa.concat_tables(results).combine_chunks()

    n_blocks = f"int(ceil(n_sources / {SOURCES_PER_BLOCK}))"
    source_totals = counts.tallies.groupBy(*GROUP_KEY).agg(
        F.sum("total").alias("source_total")
    )
    source_counts = (
        attach(
            attach(counts.tallies, source_totals, GROUP_KEY), counts.languages, ["lang"]
        )
        .selectExpr(
            "*",
            f"pmod(hash(source), {n_blocks}) AS block",
            f"explode(sequence(0, {n_blocks} - 1)) AS other",
        )
        .selectExpr("*", "least(block, other) AS low", "greatest(block, other) AS high")
    )
    shards = (
        attach(
            counts.shards,
            counts.languages.select("lang", "n_sources", "n_terms", "lang_total"),
            ["lang"],
        )
        .selectExpr("*", f"explode(sequence(0, {n_blocks} - 1)) AS high")
        .selectExpr("*", "explode(sequence(0, high)) AS low")
    )
    tile_key = ["lang", "shard", "low", "high"]
    diagonal_columns = (
        f"IF(low = high, {name}, NULL) AS {name}" for name in ("keys", "counts")
    )
    source_counts = source_counts.selectExpr(
        *tile_key,
        "source",
        "block",
        "slots",
        "counts",
        "source_total + n_terms AS mass",
    )
    shards = shards.selectExpr(
        *tile_key,
        "size(keys) AS size",
        *diagonal_columns,
        "lang_total + n_terms AS mass",
    )
    return (
        source_counts.groupBy(*tile_key)
        .cogroup(shards.groupBy(*tile_key))
        .applyInArrow(compare_tile, _COMPARISON_SCHEMA)
    )


def _to_dense_counts(sparse_counts: pa.Table, n_terms: int) -> np.ndarray:
    """Expand each row of sparse counts into a dense row of length ``n_terms``."""
    term_indices, counts = (
        sparse_counts[name].combine_chunks() for name in ("slots", "counts")
    )
    dense = np.zeros((len(sparse_counts), n_terms), np.int64)
    dense[
        np.repeat(np.arange(len(sparse_counts)), lengths(term_indices)),
        term_indices.flatten().to_numpy(),
    ] = counts.flatten().to_numpy()
    return dense


def _divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q
