"""Remove exact duplicate substrings from a corpus using a distributed merge sort of its suffixes.

Each task sorts its suffixes into runs and range-partitions them on shared splitters. Spark shuffles the front-coded
blocks, and one task per range merges them with a loser tree, whose longest common prefixes (LCPs) identify the repeats.
See :mod:`suffix_runs` for which suffixes are sorted and why no repeat is missed.

With more than a few thousand ranges, blocks would shrink to single suffixes. A corpus above 64 GB is therefore sorted in
two stages: several tasks each merge a subset of a range's blocks and hash-partition the result into sub-partitions
(``shares``), which are shuffled again.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    length,
    lit,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pagelift.functions.binding import let, with_pushdown_barrier
from pagelift.llm.batches import lengths, slice_by_size
from pagelift.llm.documents import (
    DOCUMENT_KEY,
    key_columns,
    pack_documents,
    text_or_empty,
)
from pagelift.llm.sparse_join import attach_sparse
from pagelift.llm.suffix_runs import (
    MAX_WINDOW,
    PIECE_BYTES,
    SPAN_DTYPE,
    RunBuffer,
    SortPlan,
    repartition_blocks,
    find_repeats_in_range,
)
from pagelift.operators.ordering import preceding_rows_window
from pagelift.storage import releasing_shuffles, stage

# A task holds one run or one range in memory, which takes about 15 times the size of its text.
RUN_SEGMENTS = 100_000
RANGE_BYTES = 8 * 2**20
# Also limits the size of the plan sent to every task and of the sample used to fit it.
MAX_RANGES = 2**13
_SAMPLES_PER_RANGE = 32
_MAX_TASKS = 2**17

# ``merge`` is the shuffle key: the ID of the block's target sub-partition.
_BLOCK_SCHEMA = pa.schema(
    {"merge": pa.int32(), "block": pa.binary(), "settled": pa.binary()}
)
_OUTPUT_COLUMNS = ("removed_spans", "n_bytes", "n_removed", "kept_bytes", "kept_text")


def remove_repeats(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove from each ``text`` every byte covered by a ``min_bytes``-long substring that also occurs elsewhere.

    All occurrences are removed, including overlapping ones and those within a single document. Matches never cross
    document boundaries. Adds these columns:

    - ``removed_spans``: the maximal removed spans, sorted, as UTF-8 offsets ``start`` and ``end`` (exclusive)
    - ``n_bytes`` and ``n_removed``
    - ``kept_bytes``: the remaining bytes, which may include partial characters
    - ``kept_text``: the remaining complete characters

    Null text is treated as empty. Texts of any length are searched in full, in overlapping chunks. Duplicate rows count
    as separate occurrences, and ``doc_id`` may be null or non-unique. Existing columns with the output names are
    replaced, and empty input gives empty output. Texts without repeats are not shuffled when joining the spans.
    """
    joined_df = attach_sparse(
        pack_documents(docs, *_OUTPUT_COLUMNS),
        find_repeated_spans(docs, min_bytes),
        DOCUMENT_KEY,
        "left",
    )
    joined_df = joined_df.select(
        "document",
        text_or_empty("document.text").cast("binary").alias("bytes"),
        coalesce("spans", array()).alias("spans"),
    )
    num_bytes = length("bytes")
    starts = array_prepend("spans.end", 0)
    ends = array_append("spans.start", num_bytes)

    def concat_retained(slice_fn: Callable[[Column, Column, Column], Column]) -> Column:
        # Bind the binary column once: Spark copies it on every read, which would mean one copy per span.
        return let(
            col("bytes"),
            lambda data: array_join(
                zip_with(starts, ends, partial(slice_fn, data)), ""
            ),
        )

    return joined_df.select(
        "document",
        col("spans").alias("removed_spans"),
        num_bytes.cast("long").alias("n_bytes"),
        expr(
            "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
        ).alias("n_removed"),
        concat_retained(_slice_bytes).cast("binary").alias("kept_bytes"),
        concat_retained(_slice_whole_characters).alias("kept_text"),
    ).select("document.*", *_OUTPUT_COLUMNS)


def drop_repeats(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Replace ``text`` with the ``kept_text`` from :func:`remove_repeats`, updating ``n_chars`` if present.

    Rows without repeats are unchanged. Rows left with only whitespace after removal are dropped.
    """
    deduped_df = remove_repeats(
        docs.select("doc_id", "text", struct("*").alias("row")), min_bytes
    )
    # The generator blocks filter pushdown, which would otherwise build the text a second time.
    texts_df = deduped_df.select(
        "row",
        with_pushdown_barrier(when(col("n_removed") > 0, col("kept_text"))).alias(
            "cut_text"
        ),
    )
    updates = {"text": col("cut_text"), "n_chars": length("cut_text")}
    row = col("row")
    for name in updates.keys() & docs.columns:
        row = row.withField(name, coalesce(updates[name], col("row")[name]))
    return (
        texts_df.where(r"cut_text IS NULL OR cut_text RLIKE '\\S'")
        .select(row.alias("row"))
        .select("row.*")
    )


def find_repeated_spans(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Return the key and sorted ``spans`` of each document with repeats, staged in shared storage."""
    if not 0 < min_bytes <= MAX_WINDOW:
        raise ValueError(f"min_bytes must be between 1 and {MAX_WINDOW}.")
    chunks_df = _pieces(docs, min_bytes)
    plan = _plan(chunks_df, min_bytes)
    run_segments = RUN_SEGMENTS

    def shuffle_blocks(blocks_df: DataFrame) -> GroupedData:
        num_tasks = min((len(plan.splitters) + 1) * plan.shares, _MAX_TASKS)
        return blocks_df.repartitionById(num_tasks, "merge").groupBy("merge")

    # Sort for determinism, so that a retried task sends the same blocks to each range.
    sorted_df = chunks_df.sortWithinPartitions(*DOCUMENT_KEY, "start")
    schema = from_arrow_schema(_BLOCK_SCHEMA)
    blocks_df = sorted_df.mapInArrow(
        lambda batches: _sort_runs(batches, plan, run_segments), schema
    )
    if plan.shares > 1:
        blocks_df = shuffle_blocks(blocks_df).applyInArrow(
            lambda table: _repartition_range(table, min_bytes, plan.shares), schema
        )
    spans_df = shuffle_blocks(blocks_df).applyInArrow(
        lambda table: _find_repeats(table, min_bytes),
        "id_key long, text_key long, start int, end int",
    )
    with releasing_shuffles(docs.sparkSession):
        return stage(_merge_overlapping_spans(spans_df))


def _pieces(docs: DataFrame, window: int) -> DataFrame:
    """Split texts into bounded-size chunks that overlap so that every window lies in exactly one chunk."""
    texts_df = docs.select(
        *key_columns(), text_or_empty().cast("binary").alias("bytes")
    )
    starts_sql = f"IF(length(bytes) < {window}, NULL, sequence(0, length(bytes) - {window}, {PIECE_BYTES}))"
    return texts_df.selectExpr("*", f"explode({starts_sql}) AS start").selectExpr(
        *DOCUMENT_KEY,
        "start",
        f"substring(bytes, start + 1, {PIECE_BYTES + window - 1}) AS bytes",
    )


def _plan(chunks_df: DataFrame, window: int) -> SortPlan:
    total_bytes = chunks_df.agg(F.sum(length("bytes"))).first()[0] or 0
    parallelism = chunks_df.sparkSession.sparkContext.defaultParallelism
    num_ranges = min(max(math.ceil(total_bytes / RANGE_BYTES), parallelism), MAX_RANGES)
    shares = max(math.ceil(total_bytes / RANGE_BYTES / num_ranges), 1)
    num_samples = num_ranges * _SAMPLES_PER_RANGE

    interval = max(total_bytes // num_samples, window)
    first = f"pmod(xxhash64(id_key, text_key, start), {interval})"
    last = f"length(bytes) - {window}"
    offsets_df = chunks_df.selectExpr(
        "*",
        f"explode(IF({first} > {last}, NULL, sequence({first}, {last}, {interval}))) AS offset",
    )
    samples_df = offsets_df.selectExpr(
        "xxhash64(id_key, text_key, start, offset) AS draw",
        f"substring(bytes, offset + 1, {window * 3 // 2}) AS bytes",
    )
    return SortPlan.fit(
        window,
        [bytes(row.bytes) for row in samples_df.orderBy("draw").take(num_samples)],
        num_ranges,
        shares,
    )


def _sort_runs(
    batches: Iterator[pa.RecordBatch], plan: SortPlan, run_segments: int
) -> Iterator[pa.RecordBatch]:
    def serialize_run(run: RunBuffer) -> pa.RecordBatch:
        blocks = (
            (range_id * plan.shares + crc32(block) % plan.shares, block)
            for range_id, block in run.blocks()
        )
        return _to_shuffle_batch(blocks, run.settled())

    run = RunBuffer(plan)
    for batch in batches:
        spans = np.zeros(batch.num_rows, SPAN_DTYPE)
        for name in (*DOCUMENT_KEY, "start"):
            spans[name] = batch[name]
        for row_slice in slice_by_size(lengths(batch["bytes"]), PIECE_BYTES):
            run.add(batch["bytes"][row_slice].to_pylist(), spans[row_slice])
            if len(run) >= run_segments:
                yield serialize_run(run)
                run = RunBuffer(plan)
    if len(run):
        yield serialize_run(run)


def _repartition_range(table: pa.Table, window: int, shares: int) -> pa.Table:
    base_merge_id = table["merge"][0].as_py() // shares * shares
    blocks, resolved_spans = repartition_blocks(
        table["block"].to_pylist(), window, shares
    )
    return pa.table(
        _to_shuffle_batch(
            ((base_merge_id + subpartition, block) for subpartition, block in blocks),
            _append_resolved_spans(resolved_spans, table),
        )
    )


def _find_repeats(table: pa.Table, window: int) -> pa.Table:
    spans = _append_resolved_spans(
        find_repeats_in_range(table["block"].to_pylist(), window), table
    )
    return pa.table({name: spans[name].copy() for name in SPAN_DTYPE.names})


def _to_shuffle_batch(
    blocks: Iterable[tuple[int, bytes]], settled: np.ndarray
) -> pa.RecordBatch:
    """Build one row per block. The ``settled`` spans only pass through the shuffle, spread evenly across the rows."""
    merge_ids, payloads = zip(*blocks)
    serialized_spans = [
        part.tobytes() for part in np.array_split(settled, len(merge_ids))
    ]
    return pa.record_batch(
        [merge_ids, payloads, serialized_spans], schema=_BLOCK_SCHEMA
    )


def _append_resolved_spans(spans: np.ndarray, table: pa.Table) -> np.ndarray:
    return np.append(
        spans, np.frombuffer(b"".join(table["settled"].to_pylist()), SPAN_DTYPE)
    )


def _merge_overlapping_spans(spans_df: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans in a single shuffle."""
    order_cols = ["start", "end"]
    is_run_start = coalesce(
        col("start")
        > F.max("end").over(preceding_rows_window(DOCUMENT_KEY, order_cols)),
        lit(True),
    )
    run_id = count_if("opens").over(
        Window.partitionBy(*DOCUMENT_KEY).orderBy(*order_cols)
    )
    numbered_df = spans_df.withColumn("opens", is_run_start).withColumn("run", run_id)
    merged_df = numbered_df.groupBy(*DOCUMENT_KEY, "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged_df.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def _slice_bytes(data: Column, start: Column, end: Column) -> Column:
    return substring(data, start + 1, end - start).cast("string")


def _slice_whole_characters(data: Column, start: Column, end: Column) -> Column:
    return _slice_bytes(
        data,
        _find_character_boundary(data, start, 1),
        _find_character_boundary(data, end, -1),
    )


def _find_character_boundary(data: Column, offset: Column, direction: int) -> Column:
    """Return the UTF-8 character boundary nearest to ``offset`` in the given direction."""
    candidates = [offset + direction * step for step in range(4)]
    continuation_range = (lit(b"\x80"), lit(b"\xbf"))
    return coalesce(
        *(
            when(~substring(data, pos + 1, 1).between(*continuation_range), pos)
            for pos in candidates
        )
    )
