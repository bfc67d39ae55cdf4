"""Count frequent terms by language and source in two passes, without shuffling document text.

The first pass finds the exact set of frequent terms. These are partitioned into shards, each with a minimal perfect
hash, and the shards are broadcast. The second pass looks up each term and counts it in a dense array for its group, so
tasks emit only slot indices and counts, in one row per group and shard regardless of the number of documents.

The vocabulary grows with the corpus, so only the most frequent terms that fit within a size limit are broadcast. If
there are more, Spark aggregates the terms missing from the broadcast and joins them to the remaining shards.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    expr,
    inline,
    spark_partition_id,
    when,
)

from pagelift.llm.batches import (
    SLICE_SIZE,
    ddl_to_arrow_schema,
    to_list_array,
    to_string_array,
    flat_bytes,
    iter_text_chunks,
    lengths,
    slice_by_size,
)
from pagelift.llm.documents import text_or_empty
from pagelift.llm.perfect_hash import ShardedHash, build_shard, get_shard_id
from pagelift.operators import joins
from pagelift.storage import observed, stage

GROUP_KEY = ["lang", "source"]
#: Every task emits counts for the broadcast shards, so they are smaller to spread a hot group over many reducers.
SENT_SHARD_TERMS, OTHER_SHARD_TERMS = 2**12, 2**15
#: Maximum total slots in a task's dense arrays. Above this limit, the task flushes its smallest groups.
MAX_BUFFERED_SLOTS = 2**23
#: A group can appear in every task, so partial counts are tree-reduced, at most this many tasks at a time.
FAN_IN = 64
#: Longer texts are processed in chunks of about this size, split on term boundaries.
PIECE_BYTES = 2 * SLICE_SIZE

_SLICE_SIZE = 4 * SLICE_SIZE
# Lowercases A-Z and maps every non-letter ASCII character to a space.
_CASE_FOLD_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
).lower()
_TERM_SEPARATOR = rb"[^A-Za-z\x80-\xff]"
# Upper bound on a term's size in a shard: its text, an offset, a displacement, and the shard key if it is the only term.
_TERM_BYTES_SQL = "octet_length(term) + 8 + octet_length(lang)"
_FREQUENCY_LEVEL_SQL = "int(4 * log2(documents))"
_SHARD_SCHEMA = "lang string, shard int, sent_shards int, displacements array<int>, keys array<string>, counts array<long>"
_SLOT_COUNTS_SCHEMA = (
    "lang string, source string, shard int, slots array<int>, counts array<long>"
)


@dataclass(frozen=True)
class TermCounts:
    """The three materialized tables returned by :func:`count_terms`.

    - ``languages``: ``lang``, ``n_sources``, ``n_shards``, ``n_terms`` and their total occurrences, ``lang_total``
    - ``shards``: ``lang``, ``shard``, and the shard's terms (``keys``) and language-wide ``counts`` in slot order
    - ``tallies``: per ``lang``, ``source`` and ``shard``, the non-zero ``slots``, their ``counts`` and the ``total``
    """

    languages: joins.Lookup
    shards: DataFrame
    tallies: DataFrame


def count_terms(docs: DataFrame, min_documents: int = 3) -> TermCounts:
    """Count terms in ``text`` by ``lang`` and ``source``, keeping those in at least ``min_documents`` rows of a language.

    A term is a sequence of ASCII letters and non-ASCII characters, with A-Z lowercased. Nulls are treated as empty.
    """
    texts_df = docs.select(
        *(text_or_empty(name).alias(name) for name in (*GROUP_KEY, "text"))
    )
    max_task_ids_df = (
        texts_df.withColumn("task", spark_partition_id())
        .groupBy(*GROUP_KEY)
        .agg(F.max("task").alias("task"))
    )
    groups_df, metrics = observed(
        stage, max_task_ids_df, last_task=expr("coalesce(max(task), 0)")
    )
    terms_df = _find_frequent_terms(texts_df, min_documents)
    lang_stats_df = (
        terms_df.unionByName(groups_df, allowMissingColumns=True)
        .groupBy("lang")
        .agg(
            expr("count(source) AS n_sources"),
            expr("count(term) AS n_terms"),
            expr("coalesce(sum(count), 0) AS lang_total"),
            expr(
                f"int(greatest(ceil(count_if(is_sent) / {SENT_SHARD_TERMS}), 1)) AS sent_shards"
            ),
            expr(
                f"int(ceil(count_if(NOT is_sent) / {OTHER_SHARD_TERMS})) AS other_shards"
            ),
        )
    )
    lang_stats_df = lang_stats_df.withColumn(
        "n_shards", expr("sent_shards + other_shards")
    )
    languages = joins.Lookup.of(lang_stats_df, other_shards=F.sum("other_shards"))
    shards_df = stage(_build_shards(joins.attach(terms_df, languages, ["lang"])))

    has_non_broadcast_shards = bool(languages.observed["other_shards"])
    counts_df = _compute_partial_counts(
        texts_df,
        _broadcast_shards(shards_df.where("shard < sent_shards")),
        has_non_broadcast_shards,
    )
    counts_df = counts_df.withColumn("task", spark_partition_id())
    if has_non_broadcast_shards:
        counts_df = _resolve_missed_terms(
            stage(counts_df), shards_df.where("shard >= sent_shards")
        )
    counts_df = _tree_reduce_counts(counts_df, metrics["last_task"])
    placeholders_df = joins.attach(groups_df, languages, ["lang"]).selectExpr(
        *GROUP_KEY, "explode(sequence(0, n_shards - 1)) AS shard"
    )
    return TermCounts(
        languages,
        shards_df,
        stage(
            _sum_partial_counts(
                counts_df.unionByName(placeholders_df, allowMissingColumns=True)
            )
        ),
    )


def _find_frequent_terms(texts_df: DataFrame, min_documents: int) -> DataFrame:
    """Return ``lang``, ``term``, ``count`` and ``is_sent``, which flags the most frequent terms that fit in a broadcast."""
    schema = "lang string, term string, documents long, count long"
    arrow_schema = ddl_to_arrow_schema(schema)

    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (lang,), texts in _iter_texts_by_group(batches, ["lang"]):
            for terms, doc_freqs, counts in _iter_term_counts(texts):
                langs = pa.repeat(lang, len(terms))
                yield pa.record_batch(
                    [langs, terms, doc_freqs, counts], arrow_schema
                ).filter(counts > 0)

    partial_counts_df = texts_df.select("lang", "text").mapInArrow(
        count_partition_terms, schema
    )
    totals_df = partial_counts_df.groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.sum("count").alias("count")
    )
    frequent_df = totals_df.where(col("documents") >= min_documents)
    terms_df, metrics = observed(
        stage, frequent_df, bytes=expr(f"coalesce(sum({_TERM_BYTES_SQL}), 0)")
    )

    min_level = 0
    excess_bytes = metrics["bytes"] - joins.BROADCAST_BYTES
    if excess_bytes > 0:
        # There are four levels per doubling of document frequency, so this collects at most 252 rows.
        for level, level_bytes in sorted(
            terms_df.groupBy(expr(_FREQUENCY_LEVEL_SQL))
            .agg(expr(f"sum({_TERM_BYTES_SQL})"))
            .collect()
        ):
            if excess_bytes > 0:
                min_level = level + 1
                excess_bytes = excess_bytes - level_bytes
    return terms_df.selectExpr(
        "lang", "term", "count", f"{_FREQUENCY_LEVEL_SQL} >= {min_level} AS is_sent"
    )


def _iter_term_counts(
    texts: pa.Array,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield terms with partial document frequencies and occurrence counts. A chunked text counts as one document."""
    prev_rows = seen_terms = None
    for rows, chunks in iter_text_chunks(texts, PIECE_BYTES, _TERM_SEPARATOR):
        terms, term_ids, row_indices = _tokenize_terms(chunks)
        row_term_keys = np.sort(row_indices * len(terms) + term_ids)
        doc_freqs = np.bincount(
            row_term_keys[np.diff(row_term_keys, prepend=-1) > 0] % max(len(terms), 1),
            minlength=len(terms),
        )
        if rows == prev_rows:
            doc_freqs[pc.index_in(seen_terms, terms).drop_null().to_numpy()] = 0
            seen_terms = pa.concat_arrays([seen_terms, terms.filter(doc_freqs > 0)])
        else:
            prev_rows, seen_terms = rows, terms
        yield terms, doc_freqs, np.bincount(term_ids, minlength=len(terms))


def _build_shards(terms_df: DataFrame) -> DataFrame:
    """Build one row per non-empty shard. Within a language, the broadcast shards have the lowest IDs."""
    arrow_schema = ddl_to_arrow_schema(_SHARD_SCHEMA)

    def build_shard_row(key: tuple, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("term")
        terms = shard["term"].combine_chunks()
        displacements, order = build_shard(terms)
        list_columns = (
            displacements,
            terms.take(order),
            shard["count"].to_numpy()[order],
        )
        return pa.table(
            [
                *([value] for value in key),
                *(to_list_array(values, [len(values)]) for values in list_columns),
            ],
            arrow_schema,
        )

    broadcast_id, non_broadcast_id = (
        get_shard_id(col("term"), col(name)) for name in ("sent_shards", "other_shards")
    )
    shard_id = when(col("is_sent"), broadcast_id).otherwise(
        col("sent_shards") + non_broadcast_id
    )
    sharded_df = terms_df.select(
        "lang", shard_id.alias("shard"), "sent_shards", "term", "count"
    )
    return sharded_df.groupBy("lang", "shard", "sent_shards").applyInArrow(
        build_shard_row, _SHARD_SCHEMA
    )


def _broadcast_shards(shards_df: DataFrame) -> Broadcast:
    """Broadcast the shards, keyed by language. Their terms were already selected to fit the broadcast size limit."""
    table = shards_df.drop("counts").toArrow()
    shards_by_lang = {
        lang: table.take(row_indices)
        for (lang,), row_indices in _row_indices_by_key(table, ["lang"])
    }
    return shards_df.sparkSession.sparkContext.broadcast(shards_by_lang)


class _SlotCounter:
    """Dense counts for one group, indexed by vocabulary slot. Tracks the used slots to avoid scanning the whole array."""

    def __init__(self, vocabulary: ShardedHash):
        self.first_slots = vocabulary.first_slots
        self.counts = np.zeros(len(vocabulary), np.int64)
        self.used: list[np.ndarray] = []
        self.total = 0

    def add(self, slots: np.ndarray, counts: np.ndarray) -> None:
        self.used.append(slots[self.counts[slots] == 0])
        self.counts[slots] += counts
        self.total += counts.sum()

    def by_shard(self) -> dict:
        slots = np.sort(np.concatenate(self.used))
        shard_ids = np.searchsorted(self.first_slots, slots, "right") - 1
        shards, sizes = np.unique(shard_ids, return_counts=True)
        local_slots = (slots - self.first_slots[shard_ids]).astype(np.int32)
        return {
            "shard": shards,
            "slots": to_list_array(local_slots, sizes),
            "counts": to_list_array(self.counts[slots], sizes),
        }


def _compute_partial_counts(
    texts_df: DataFrame, broadcast: Broadcast, keep_missed: bool
) -> DataFrame:
    """Compute per-task counts. With ``keep_missed``, also emit null-shard rows of ``missed`` terms and their counts."""
    schema = f"{_SLOT_COUNTS_SCHEMA}, missed array<string>"
    max_slots = MAX_BUFFERED_SLOTS
    arrow_schema = ddl_to_arrow_schema(schema)

    def to_record_batch(group: tuple, **columns) -> pa.RecordBatch:
        num_rows = len(columns["counts"])
        columns |= {
            name: pa.repeat(value, num_rows) for name, value in zip(GROUP_KEY, group)
        }
        return pa.record_batch(
            [
                columns.get(field.name, pa.nulls(num_rows, field.type))
                for field in arrow_schema
            ],
            arrow_schema,
        )

    def count_partition_slots(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        get_vocabulary = cache(
            lambda lang: ShardedHash(
                broadcast.value[lang], broadcast.value[lang]["sent_shards"][0].as_py()
            )
        )
        counters: dict[tuple, _SlotCounter] = {}
        free_slots = max_slots
        for group, chunks in _iter_chunks_by_group(batches):
            terms, term_ids, _ = _tokenize_terms(chunks)
            counts = np.bincount(term_ids, minlength=len(terms))
            slots = np.full(len(terms), -1)
            if group[0] in broadcast.value:
                vocabulary = get_vocabulary(group[0])
                if group not in counters:
                    free_slots -= len(vocabulary)
                    while free_slots < 0 and counters:
                        smallest_group = min(
                            counters, key=lambda group_key: counters[group_key].total
                        )
                        free_slots += len(counters[smallest_group].counts)
                        yield to_record_batch(
                            smallest_group, **counters.pop(smallest_group).by_shard()
                        )
                    counters[group] = _SlotCounter(vocabulary)
                slots = vocabulary.find(terms)
                counters[group].add(slots[slots >= 0], counts[slots >= 0])
            if keep_missed:
                missed_ids = np.flatnonzero(slots < 0)
                list_columns = {
                    "missed": terms.take(missed_ids),
                    "counts": counts[missed_ids],
                }
                yield to_record_batch(
                    group,
                    **{
                        name: to_list_array(values, [len(missed_ids)])
                        for name, values in list_columns.items()
                    },
                )
        for group, counter in counters.items():
            yield to_record_batch(group, **counter.by_shard())

    return texts_df.mapInArrow(count_partition_slots, schema)


def _resolve_missed_terms(counts_df: DataFrame, shards_df: DataFrame) -> DataFrame:
    """Convert missed terms to slot counts with an inner join to ``shards_df``. The join has one row per term and source."""
    missed_df = counts_df.where("missed IS NOT NULL").select(
        *GROUP_KEY, inline(arrays_zip("missed", "counts"))
    )
    totals_df = missed_df.groupBy(*GROUP_KEY, "missed").agg(
        array(F.sum("counts")).alias("counts")
    )
    term_slots_df = shards_df.selectExpr(
        "lang", "shard", "posexplode(keys) AS (slot, missed)"
    )
    resolved_df = totals_df.join(term_slots_df, ["lang", "missed"]).selectExpr(
        *GROUP_KEY, "shard", "array(slot) AS slots", "counts"
    )
    return (
        counts_df.where("missed IS NULL")
        .drop("missed")
        .unionByName(resolved_df, allowMissingColumns=True)
    )


def _tree_reduce_counts(counts_df: DataFrame, max_task_id: int) -> DataFrame:
    """Repeatedly sum the partial counts of adjacent tasks until at most :data:`FAN_IN` task IDs remain."""
    while max_task_id >= FAN_IN:
        counts_df = _sum_partial_counts(
            counts_df.withColumn("task", expr(f"int(task DIV {FAN_IN})")), by_task=True
        )
        max_task_id //= FAN_IN
    return counts_df


def _sum_partial_counts(counts_df: DataFrame, by_task: bool = False) -> DataFrame:
    """Sum partial counts into one row per group and shard, streaming them into a shard-sized accumulator array."""
    keys = [*GROUP_KEY, "shard"]
    schema = f"{_SLOT_COUNTS_SCHEMA}, total long"
    if by_task:
        keys = ["task", *keys]
        schema = f"task int, {schema}"
    arrow_schema = ddl_to_arrow_schema(schema)

    def sum_group_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            slots = batch["slots"].flatten().to_numpy()
            counts = np.pad(
                counts, (0, max(slots.max(initial=-1) + 1 - len(counts), 0))
            )
            np.add.at(counts, slots, batch["counts"].flatten().to_numpy())
        used_slots = np.flatnonzero(counts).astype(np.int32)
        list_columns = (
            to_list_array(values, [len(used_slots)])
            for values in (used_slots, counts[used_slots])
        )
        yield pa.record_batch(
            [*([value] for value in key), *list_columns, [counts.sum()]], arrow_schema
        )

    return (
        counts_df.select(*keys, "slots", "counts")
        .groupBy(*keys)
        .applyInArrow(sum_group_counts, schema)
    )


def _tokenize_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct terms (possibly including an unused empty string) and each occurrence's term ID and row index."""
    normalized = to_string_array(
        flat_bytes(texts).tobytes().translate(_CASE_FOLD_TABLE), lengths(texts)
    )
    tokens = pc.ascii_split_whitespace(normalized)
    encoded = tokens.values.dictionary_encode()
    is_term = lengths(tokens.values) > 0
    row_indices = np.repeat(np.arange(len(texts)), lengths(tokens))
    return (
        encoded.dictionary.cast(pa.string()),
        encoded.indices.to_numpy()[is_term],
        row_indices[is_term],
    )


def _iter_texts_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.Array]]:
    """Group each batch by ``keys`` and yield (key, texts) pairs in slices of bounded size."""
    for batch in batches:
        sizes = lengths(batch["text"])
        for key, row_indices in _row_indices_by_key(pa.table(batch), keys):
            for row_slice in slice_by_size(sizes[row_indices], _SLICE_SIZE):
                yield key, batch["text"].take(row_indices[row_slice])


def _iter_chunks_by_group(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.Array]]:
    for group, texts in _iter_texts_by_group(batches, GROUP_KEY):
        for _, chunks in iter_text_chunks(texts, PIECE_BYTES, _TERM_SEPARATOR):
            yield group, chunks


def _row_indices_by_key(
    table: pa.Table, keys: Sequence[str]
) -> Iterator[tuple[tuple, np.ndarray]]:
    indexed = table.select(keys).append_column("row", pa.array(np.arange(len(table))))
    grouped = indexed.group_by(keys, use_threads=False).aggregate([("row", "list")])
    return zip(
        zip(*grouped.select(keys).to_pydict().values()), grouped["row_list"].to_numpy()
    )
