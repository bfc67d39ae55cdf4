"""Build the search plan for detecting benchmark leaks in a corpus: the word sequences to align and their seed n-grams.

Items often share a reading passage or template, so a document containing only that part would have to be aligned with
all of them. To avoid this, items with the same shared words form a *family*, whose *outline* is those words with the
item-specific ones masked. Seeds within the shared words point to the outline; all others point to their own item.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    greatest,
    inline,
    least,
    lit,
    size,
    sort_array,
    struct,
    xxhash64,
)

from pagelift.llm.alignment import BLANK, MATCH, Words, hash_ngrams
from pagelift.llm.batches import to_list_array, with_arrow_columns
from pagelift.llm.documents import text_or_empty
from pagelift.operators.joins import Lookup, attach
from pagelift.storage import observed, stage

#: Word offsets within a seed: a trigram, a bigram and a skip-bigram. Both bigram shapes hash the same way, so they
#: also match a copy with a word inserted or deleted after every word.
NGRAM_SHAPES = ((0, 1, 2), (0, 1), (0, 2))
# Minimum number of consecutive words for text to count as shared.
_SHARED_RUN_WORDS = 4
_SEED_TYPE = "struct<gram long, position long, is_strong boolean, is_shared boolean>"
_PLAN_SCHEMA = (
    f"is_provable boolean, family long, outline array<long>, seeds array<{_SEED_TYPE}>"
)


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for leak detection and seed n-gram selection.

    An alignment scores 2 per matching word and -1 per substitution, insertion or deletion. It is a leak if it scores as
    much as matching ``min_similarity`` of the item's words, with a minimum of ``min_words`` or the whole item; or as
    much as ``sure_words`` words, regardless of item length. A match for an item shorter than ``short_words`` words is
    inconclusive if corpus word frequencies predict more than ``chance_copies`` occurrences by chance.

    An n-gram is a strong seed if it is expected at fewer than one in ``10 ** rarity`` positions. Substituting a word
    after every n leaves only one periodic series of n-grams intact, so the rarest in each series is also strong. To
    cover the whole item, the rarest in each window of ``seed_spacing`` n-grams is a weak seed. A passage is aligned if
    it has one strong seed or two weak ones. A run of words is shared if it occurs in more than ``family_items`` items.
    """

    min_similarity: float = 0.4
    min_words: int = 6
    sure_words: int = 13
    short_words: int = 5
    chance_copies: float = 0.01
    rarity: float = 9.0
    seed_spacing: int = 4
    family_items: int = 20

    def needed_score(self, n_words: Column) -> Column:
        """Return the minimum alignment score that counts as a leak."""
        min_matches = greatest(
            n_words * expr(f"{self.min_similarity}BD"),
            least(n_words, lit(self.min_words)),
        )
        return ceil(MATCH * least(min_matches, lit(self.sure_words))).cast("int")


class SearchPlan(NamedTuple):
    """Lookup tables for the leak search. A *target* is an item or a family's outline.

    - ``seeds``: each ``gram`` with its ``is_strong`` flag, ``target`` and ``position`` in the target's ``size`` words
    - ``words``: each ``target`` with its hashed ``words``
    - ``credits``: each ``target`` with its ``family``, its ``levels`` (the number of ``items`` leaked at each
      ``needed`` score threshold), and the ``item_id`` and ``item_words`` of its shortest item
    - ``skipped``: the ``item_id`` and ``text`` of the ``n_skipped`` distinct items for which a match is inconclusive
    """

    seeds: Lookup
    words: DataFrame
    credits: DataFrame
    skipped: DataFrame
    n_skipped: int


def deduplicate_items(benchmark: DataFrame) -> DataFrame:
    """Return one ``item`` per distinct ``text``, with its smallest ``item_id`` and hashed ``words`` and ``runs``."""

    def tokenize(texts: pa.Array) -> list[pa.Array]:
        words = Words.of(texts)
        positions, runs = words.grams(range(_SHARED_RUN_WORDS))
        hashes_with_rows = ((words.hashes, words.rows), (runs, words.rows[positions]))
        return [
            to_list_array(hashes, np.bincount(rows, minlength=len(texts)))
            for hashes, rows in hashes_with_rows
        ]

    deduplicated = benchmark.groupBy(text_or_empty().alias("text")).agg(
        F.min("item_id").alias("item_id")
    )
    items = deduplicated.withColumn("item", xxhash64("text"))
    return stage(
        with_arrow_columns(
            items, [col("text")], "words array<long>, runs array<long>", tokenize
        )
    )


def plan_search(items: DataFrame, word_counts: Lookup, rules: LeakRules) -> SearchPlan:
    """Select seeds for :func:`deduplicate_items` output, using each ``word``'s ``count`` and the corpus ``total``."""
    total_words = word_counts.observed["total"] or 1

    def plan_batch(word_lists: pa.ListArray, stats_lists: pa.ListArray) -> list:
        plans = []
        for words, word_stats in zip(
            word_lists.to_numpy(zero_copy_only=False), stats_lists
        ):
            _, counts, starts_shared_run = map(
                np.asarray, word_stats.values[: len(words)].flatten()
            )
            plans.append(
                _plan_item(
                    words,
                    np.log10(total_words / counts),
                    starts_shared_run,
                    total_words,
                    rules,
                )
            )
        return list(map(list, zip(*plans)))

    with_stats = items.drop("runs").join(
        _compute_word_stats(items, word_counts, rules), "item"
    )
    planned = with_arrow_columns(
        with_stats, [col("words"), col("facts")], _PLAN_SCHEMA, plan_batch
    ).drop("facts")
    planned, metrics = observed(
        stage, planned, skipped=expr("count_if(NOT is_provable)")
    )

    target_cols = {
        "target": expr("IF(is_shared, family, item)"),
        "words": expr("IF(is_shared, outline, words)"),
    }
    provable = planned.where("is_provable").withColumn("item_words", size("words"))
    targets = provable.selectExpr(
        "*", "explode(array(false, true)) AS is_shared"
    ).withColumns(target_cols)
    targets = targets.where("target IS NOT NULL").withColumn(
        "family", coalesce("family", "item")
    )
    seeds = (
        provable.select("*", inline("seeds"))
        .withColumns(target_cols)
        .withColumn("size", size("words"))
    )
    return SearchPlan(
        Lookup.of(
            seeds.groupBy("target", "size", "gram", "position").agg(
                F.max("is_strong").alias("is_strong")
            )
        ),
        targets.select("target", "words").distinct(),
        _compute_target_credits(targets, rules),
        planned.where("NOT is_provable").select("item_id", "text"),
        metrics["skipped"],
    )


def _compute_word_stats(
    items: DataFrame, word_counts: Lookup, rules: LeakRules
) -> DataFrame:
    """Return ``facts`` per ``item``: each word's corpus count and whether it starts a shared run, in word order."""
    tokens = items.selectExpr(
        "item", "posexplode_outer(arrays_zip(words, runs)) AS (position, at)"
    )
    tokens = tokens.selectExpr("item", "position", "at.words AS word", "at.runs AS run")
    run_counts = (
        tokens.where("run IS NOT NULL")
        .groupBy("run")
        .agg(count_distinct("item").alias("items"))
    )
    shared_runs = run_counts.where(f"items > {rules.family_items}")
    enriched = attach(
        attach(tokens, word_counts, ["word"], "left"), shared_runs, ["run"], "left"
    )
    word_stats = expr("struct(position, coalesce(count, 1), items IS NOT NULL)")
    return enriched.groupBy("item").agg(
        sort_array(collect_list(word_stats)).alias("facts")
    )


def _compute_target_credits(targets: DataFrame, rules: LeakRules) -> DataFrame:
    levels = targets.groupBy(
        "target", "family", rules.needed_score(col("item_words")).alias("needed")
    ).agg(
        count("*").alias("items"),
        F.min(struct("item_words", "item_id")).alias("shortest"),
    )
    by_target = levels.groupBy("target", "family").agg(
        collect_list(struct("needed", "items")).alias("levels"),
        F.min("shortest").alias("shortest"),
    )
    return by_target.select("target", "family", "levels", "shortest.*")


def _plan_item(
    words: np.ndarray,
    surprisal: np.ndarray,
    starts_run: np.ndarray,
    total: int,
    rules: LeakRules,
) -> tuple:
    """Return one item's :data:`_PLAN_SCHEMA` values. ``surprisal`` is -log10 of each word's relative frequency."""
    if (
        len(words) < 2
        or len(words) < rules.short_words
        and surprisal.sum() < math.log10(total / rules.chance_copies)
    ):
        return False, None, None, []

    is_shared = np.convolve(starts_run, np.ones(_SHARED_RUN_WORDS, bool))[: len(words)]
    outline_start = int(is_shared.argmax())
    outline = np.trim_zeros(np.where(is_shared, words, BLANK))
    seeds = []
    for shape in NGRAM_SHAPES:
        ngrams = hash_ngrams(words, shape)
        word_positions = np.arange(len(ngrams))[:, None] + shape
        rarity = surprisal[word_positions].sum(axis=1)
        in_outline = is_shared[word_positions].all(axis=1)
        # Select separate seeds for item-specific words, even if the shared words are much rarer.
        for candidates in (np.arange(len(ngrams)), np.flatnonzero(~in_outline))[
            : 1 + in_outline.any()
        ]:
            for index, is_strong in _select_rarest_seeds(
                rarity, candidates, shape, rules
            ).items():
                seeds.append(
                    (
                        ngrams[index],
                        index - outline_start * in_outline[index],
                        is_strong,
                        in_outline[index],
                    )
                )
    return (
        True,
        xxhash.xxh64_intdigest(outline.tobytes()) >> 1 if len(outline) else None,
        outline,
        seeds,
    )


def _select_rarest_seeds(
    rarity: np.ndarray, indices: np.ndarray, shape: tuple[int, ...], rules: LeakRules
) -> dict[int, bool]:
    """Select seeds from the n-grams at ``indices``, mapping each seed's index to whether it is strong."""
    if not len(indices):
        return {}
    windows = sliding_window_view(
        rarity[indices], min(rules.seed_spacing, len(indices))
    )
    weak = indices[np.arange(len(windows)) + windows.argmax(axis=1)]
    period = shape[1] if shape[1] > 1 else len(shape) + 1
    series = (indices[indices % period == offset] for offset in range(period))
    strong = [
        *indices[rarity[indices] >= rules.rarity],
        *(idx[rarity[idx].argmax()] for idx in series if len(idx)),
    ]
    return dict.fromkeys(weak, False) | dict.fromkeys(strong, True)
