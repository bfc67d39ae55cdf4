"""Detect exact, edited or partial copies of benchmark items in training documents using seed-and-extend alignment.

Each item's rare word n-grams serve as seeds (see :mod:`leak_seeds`). Documents are joined to items on these seeds, and
the passage around each cluster of hits is aligned with the item. Neither side needs to be small: only a fixed-size
filter is sent to all tasks, and it keeps just the few n-grams that may be seeds.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    inline,
    min_by,
    struct,
)

from pagelift.llm.alignment import GAP, MATCH, Sequences, Words, align
from pagelift.llm.batches import (
    to_list_array,
    lengths,
    slice_by_size,
    start_offsets,
    with_arrow_columns,
)
from pagelift.llm.documents import (
    DOCUMENT_KEY,
    key_columns,
    pack_documents,
    text_or_empty,
)
from pagelift.llm.leak_seeds import (
    NGRAM_SHAPES,
    LeakRules,
    SearchPlan,
    deduplicate_items,
    plan_search,
)
from pagelift.llm.sparse_join import attach_sparse
from pagelift.operators.joins import Lookup, attach
from pagelift.sinks.tables import publish

# The filter takes 8 MB at most.
FILTER_BITS = 26
_SLICE_SIZE = 2**17
# Maximum passage words per item word in an optimal alignment, since one match offsets only MATCH // -GAP insertions.
_PASSAGE_SPAN_FACTOR = 1 + MATCH // -GAP
_OUTPUT_COLUMNS = (
    "contaminated",
    "n_items",
    "item_id",
    "similarity",
    "match_start",
    "match_end",
)


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    skipped_path: str | None = None,
) -> DataFrame:
    """Flag the rows of ``docs`` whose ``text`` leaks an item from ``benchmark`` (``item_id``, ``text``).

    ``contaminated`` and ``n_items``, the number of distinct leaked texts, are never null. ``item_id``, ``similarity``
    (the fraction of a perfect score), ``match_start`` and ``match_end`` (character offsets) describe the most similar
    leak, or are null. Ties and items with identical text resolve to the smallest ``item_id``, then the earliest match.
    If a document contains no seed specific to an item in a family, that item is scored on the shared words only.

    Items that are empty, or too short and common to prove a leak, are counted in a warning and published to
    ``skipped_path``. Null and empty documents are clean, and documents are never truncated. Duplicate rows get the same
    result, and ids may be null or duplicated. Existing columns with the output names are replaced. An empty corpus
    returns no rows, and an empty benchmark marks every row clean.
    """
    best_match = min_by(
        struct(*_OUTPUT_COLUMNS[2:]),
        struct(-col("similarity"), "item_id", "match_start", "match_end"),
    )
    leaks = find_leaks(docs, benchmark, rules, skipped_path)
    leak_summary = leaks.groupBy(*DOCUMENT_KEY).agg(
        F.sum("n_items").alias("n_items"), best_match.alias("best")
    )
    return attach_sparse(
        pack_documents(docs, *_OUTPUT_COLUMNS),
        leak_summary.select(*DOCUMENT_KEY, "n_items", "best.*"),
        DOCUMENT_KEY,
        "left",
    ).selectExpr(
        "document.*",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        *_OUTPUT_COLUMNS[2:],
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    skipped_path: str | None = None,
) -> DataFrame:
    """Return the rows that :func:`flag_contaminated` would mark clean, unchanged."""
    contaminated_keys = (
        find_leaks(docs, benchmark, rules, skipped_path)
        .select(*DOCUMENT_KEY)
        .distinct()
    )
    return attach_sparse(
        pack_documents(docs), contaminated_keys, DOCUMENT_KEY, "left_anti"
    ).select("document.*")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    skipped_path: str | None = None,
) -> DataFrame:
    """Return one row per document and leaked item or family, with the best passage's score and offsets.

    ``n_items`` is the number of items a row represents. An item already counted in its family's row counts as 0 in its
    own row.
    """
    texts = docs.select(*key_columns(), text_or_empty().alias("text"))
    items = deduplicate_items(benchmark)
    plan = plan_search(
        items,
        _count_words(texts, HashFilter.of(items.select(explode("words")), "col")),
        rules,
    )
    if plan.n_skipped:
        logging.getLogger(__name__).warning(
            "%d benchmark items are too short to prove a leak.", plan.n_skipped
        )
    if skipped_path:
        publish(plan.skipped, skipped_path)

    passage = struct("score", "match_start", "match_end")
    best_match = min_by(
        passage, struct(-col("score"), "match_start", "match_end")
    ).alias("best")
    scores = (
        _aligned(texts, _find_candidate_passages(texts, plan))
        .groupBy(*DOCUMENT_KEY, "target")
        .agg(best_match)
        .select(*DOCUMENT_KEY, "target", "best.*")
    )
    leaks = attach(scores, plan.credits, ["target"]).where(
        "score >= array_min(levels.needed)"
    )
    family_score = expr("max(IF(target = family, score, 0))").over(
        Window.partitionBy(*DOCUMENT_KEY, "family")
    )
    should_count = (
        "level.needed <= score AND (target = family OR level.needed > family_score)"
    )
    return leaks.withColumn("family_score", family_score).selectExpr(
        *DOCUMENT_KEY,
        f"aggregate(levels, 0L, (items, level) -> items + IF({should_count}, level.items, 0)) AS n_items",
        "item_id",
        "score",
        f"score / ({MATCH} * item_words) AS similarity",
        "match_start",
        "match_end",
    )


@dataclass(frozen=True)
class HashFilter:
    """Bitset of 64-bit hash prefixes, serialized as its non-zero words. No false negatives, few false positives."""

    places: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, column: str) -> "HashFilter":
        prefixes = rows.selectExpr(
            f"shiftrightunsigned({column}, {64 - FILTER_BITS}) AS prefix"
        )
        bitset_words = prefixes.groupBy(expr("prefix div 64")).agg(
            expr("bit_or(shiftleft(1L, int(prefix % 64)))")
        )
        return cls(*(column.to_numpy() for column in bitset_words.toArrow().columns))

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        prefixes = hashes >> 64 - FILTER_BITS & 2**FILTER_BITS - 1
        return self._bits[prefixes >> 6] >> (prefixes & 63) & 1 == 1

    @cached_property
    def _bits(self) -> np.ndarray:
        bits = np.zeros(2**FILTER_BITS // 64, np.int64)
        bits[self.places] = self.words
        return bits


def _count_words(texts: DataFrame, word_filter: HashFilter) -> Lookup:
    """Count each ``word`` that passes the filter, grouping the rest under null. Observes the sum as ``total``."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matched_hashes, total = [], 0
            for row_slice in slice_by_size(lengths(batch["text"]), _SLICE_SIZE):
                hashes = Words.of(batch["text"][row_slice]).hashes
                matched_hashes.append(hashes[word_filter.passes(hashes)])
                total += len(hashes)
            words, counts = (
                pa.chunked_array(matched_hashes, pa.int64()).value_counts().flatten()
            )
            yield pa.record_batch({"word": words, "count": counts})
            yield pa.record_batch(
                {
                    "word": pa.nulls(1, pa.int64()),
                    "count": [total - sum(map(len, matched_hashes))],
                }
            )

    partial_counts = texts.select("text").mapInArrow(
        count_batches, "word long, count long"
    )
    return Lookup.of(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
        total=F.sum("count"),
    )


def _find_candidate_passages(texts: DataFrame, plan: SearchPlan) -> DataFrame:
    """Return the ``passages`` to align per document, each with a ``target``, its ``words`` and a word range.

    Seed hits that imply roughly the same target start are clustered into one passage, wide enough to cover any
    alignment through one of them. Documents without candidates are omitted.
    """
    seed_filter = HashFilter.of(plan.seeds.rows, "gram")

    def find_seed_hits(batch: pa.Array) -> list[pa.Array]:
        words = Words.of(batch)
        matches = (
            np.stack(ngrams)[:, seed_filter.passes(ngrams[1])]
            for ngrams in map(words.grams, NGRAM_SHAPES)
        )
        positions, ngrams = np.concatenate(list(matches), axis=1)
        rows = words.rows[positions]
        hits = pa.StructArray.from_arrays(
            [ngrams, positions - np.searchsorted(words.rows, rows)], ["gram", "at"]
        )
        return [
            to_list_array(
                hits.take(np.argsort(positions)),
                np.bincount(rows, minlength=len(batch)),
            )
        ]

    texts_with_hits = with_arrow_columns(
        texts,
        [col("text")],
        "hits array<struct<gram long, at long>>",
        find_seed_hits,
        _SLICE_SIZE,
    )
    hits = attach(
        texts_with_hits.select(*DOCUMENT_KEY, inline("hits")), plan.seeds, ["gram"]
    )
    clusters = hits.groupBy(
        *DOCUMENT_KEY, "target", expr("floor((at - position) / size)")
    ).agg(
        expr(f"min(at - {_PASSAGE_SPAN_FACTOR} * position) AS first"),
        expr(f"max(at + {_PASSAGE_SPAN_FACTOR} * (size - position)) AS stop"),
        expr("bool_or(is_strong) OR min(gram) < max(gram) AS is_likely"),
    )
    passages = attach(clusters.where("is_likely"), plan.words, ["target"])
    return passages.groupBy(*DOCUMENT_KEY).agg(
        collect_list(struct("target", "words", "first", "stop")).alias("passages")
    )


def _aligned(texts: DataFrame, passages: DataFrame) -> DataFrame:
    """Align the passages and return one row for each, with its ``target``, ``score`` and matched character range."""
    field_names = ["target", "score", "match_start", "match_end"]

    def align_batch(batch: pa.Array, passage_lists: pa.ListArray) -> list[pa.Array]:
        words, (targets, target_words, passage_starts, passage_stops) = (
            Words.of(batch),
            passage_lists.flatten().flatten(),
        )
        word_counts = np.bincount(words.rows, minlength=len(batch))
        word_offsets, word_counts = (
            np.repeat(per_text, lengths(passage_lists))
            for per_text in (start_offsets(word_counts), word_counts)
        )
        passage_starts, passage_stops = (
            word_offsets + np.clip(bounds.to_numpy(), 0, word_counts)
            for bounds in (passage_starts, passage_stops)
        )
        scores, starts, ends = align(
            Sequences.of(target_words),
            Sequences(words.hashes, passage_starts, passage_stops - passage_starts),
        )
        fields = [
            targets,
            scores,
            words.starts[passage_starts + starts],
            words.ends[passage_starts + ends - 1],
        ]
        return [
            to_list_array(
                pa.StructArray.from_arrays(fields, field_names), lengths(passage_lists)
            )
        ]

    schema = (
        f"aligned array<struct<{', '.join(f'{name} long' for name in field_names)}>>"
    )
    alignments = with_arrow_columns(
        attach_sparse(texts, passages, DOCUMENT_KEY),
        [col("text"), col("passages")],
        schema,
        align_batch,
    )
    return alignments.select(*DOCUMENT_KEY, inline("aligned"))
