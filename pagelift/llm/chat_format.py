"""Format conversations as training windows under a token budget, using only built-in Spark expressions.

A turn is rendered as ``<|role|>``, a newline, its text, ``</s>`` and a newline. Roles and texts are escaped so they
cannot spoof a turn delimiter: backslashes are doubled, and one is inserted after each control string's first character.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    greatest,
    length,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagelift.llm.batches import SLICE_SIZE, lengths, slice_by_size
from pagelift.llm.chat_windows import TokenBudget, plan_windows
from pagelift.llm.documents import text_or_empty
from pagelift.operators import joins

ROLE_OPEN = "<|"
ROLE_CLOSE = "|>\n"
TURN_END = "</s>\n"
#: Delimiters from this and other common chat templates that a tokenizer might treat as special tokens.
CONTROL_STRINGS = (
    "<|",
    "|>",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
)
#: Maximum total size of a conversation's windows that may be collected into one value to compute its digests.
MAX_COLLECT_BYTES = 32 * 2**20


def format_windows(
    turns: DataFrame, budget: TokenBudget = TokenBudget(), tokens: Column | None = None
) -> DataFrame:
    """Split conversations (``conv_id``, ``turn``, ``role``, ``text``) into windows of whole turns, one row per window.

    Every turn is new in exactly one window. A window holds as many new turns as fit, preceded by the conversation's
    first system turn and as much history as ``budget`` allows. ``tokens`` is the token count of a row's
    :func:`format_turn` output, e.g. from :func:`token_estimate.estimate_tokens`. It defaults to the byte length,
    an upper bound for any tokenizer with bytes in its vocabulary.

    - ``conv_id`` and ``window``: the number of the first new turn, which orders a conversation's windows
    - ``is_long``: whether the conversation is too long to collect into one row (see :mod:`chat_windows`)
    - ``text``, ``n_tokens``, ``n_turns``, and ``n_repeated``, the number of leading turns repeated as context
    - ``loss_spans``: character offsets ``start`` and ``end`` of each new assistant text; repeated ones are masked
    - ``over_budget``: a turn that does not fit even with only the system turn gets its own window, untruncated

    Null roles and texts are treated as empty. Rows with a null ``conv_id`` form one conversation, and null turns sort
    first. Rows with the same turn number are all kept, including exact duplicates, ordered by role and text. All other
    input columns are dropped regardless of name, and empty input produces no windows.
    """
    token_count = octet_length(format_turn()) if tokens is None else tokens
    entries_df = turns.select(
        # Wrap the id in a struct to make the join key null-safe.
        struct("conv_id").alias("conversation"),
        struct(
            col("turn").cast("long").alias("turn"),
            text_or_empty("role").alias("role"),
            text_or_empty().alias("text"),
            greatest(token_count.cast("long"), lit(1)).alias("tokens"),
        ).alias("entry"),
    )
    return _render_windows(plan_windows(entries_df, budget), budget)


def digest_conversations(windows_df: DataFrame) -> DataFrame:
    """Parse each conversation's windows and compute counts and checksums for reconciliation with the source.

    ``n_turns`` and ``turns_sha256`` cover the new turns, each serialized as its role and text, newline-terminated.
    ``loss_chars`` and ``loss_sha256`` cover the text in the loss spans. Windows of short conversations are already
    co-located when they come directly from :func:`format_windows`, so they are aggregated separately without a shuffle.
    Spark has no incremental SHA-256, so long ones stream through Python, but only if over :data:`MAX_COLLECT_BYTES`.
    """
    short_digests_df = _aggregate_digests(
        _parse_windows(windows_df.where("NOT is_long"))
    )
    long_df = _parse_windows(windows_df.where("is_long")).withColumn(
        "conversation", struct("conv_id")
    )
    sizes_df = long_df.groupBy("conversation").agg(
        F.sum(octet_length("text")).alias("bytes")
    )
    oversized = joins.Lookup.of(
        sizes_df.where(f"bytes > {MAX_COLLECT_BYTES}").select("conversation")
    )
    if not oversized.size_bytes:
        return short_digests_df.union(_aggregate_digests(long_df))

    collectable_df, oversized_df = (
        joins.attach(long_df, oversized, ["conversation"], how)
        for how in ("left_anti", "left_semi")
    )
    return short_digests_df.union(_aggregate_digests(collectable_df)).union(
        _stream_digests(oversized_df, short_digests_df.schema)
    )


def format_turn() -> Column:
    """Render a row's ``role`` and ``text`` as they appear in a window, with delimiters and escaping."""
    role = escape(text_or_empty("role"))
    text = escape(text_or_empty())
    return concat(lit(ROLE_OPEN), role, lit(ROLE_CLOSE), text, lit(TURN_END))


def escape(text: Column) -> Column:
    """Escape backslashes and control strings. Reversed by :func:`unescape`."""
    control_pattern = "|".join(
        rf"\Q{control[0]}\E(?=\Q{control[1:]}\E)" for control in CONTROL_STRINGS
    )
    # A character class lookahead skips the full alternation for nearly every character.
    first_chars = "".join(sorted({rf"\{control[0]}" for control in CONTROL_STRINGS}))
    return regexp_replace(
        text, rf"(?=[\\{first_chars}])(?:\\|{control_pattern})", r"$0\\"
    )


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def parse_turns(text: Column) -> Column:
    """Parse a window's text into an array of (``role``, ``text``) structs, one per turn."""

    def parse_turn(turn: Column) -> Column:
        parts = split(substr(turn, lit(len(ROLE_OPEN) + 1)), rf"\Q{ROLE_CLOSE}\E", 2)
        return struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return transform(array_remove(split(text, rf"\Q{TURN_END}\E"), ""), parse_turn)


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span in a window."""
    return transform(
        loss_spans,
        lambda span: unescape(substring(text, span.start + 1, span.end - span.start)),
    )


def _render_windows(windows_df: DataFrame, budget: TokenBudget) -> DataFrame:
    def render_turn(turn: Column, index: Column) -> Column:
        return struct(
            concat(lit(ROLE_OPEN), escape(turn.role), lit(ROLE_CLOSE)).alias("head"),
            escape(turn.text).alias("body"),
            ((turn.role == "assistant") & (index >= col("n_repeated"))).alias("target"),
        )

    loss_spans_sql = f"""aggregate(
        parts,
        named_struct('chars', 0, 'spans', CAST(array() AS array<struct<start: int, end: int>>)),
        (done, part) -> named_struct(
            'chars', done.chars + length(part.head) + length(part.body) + {len(TURN_END)},
            'spans', IF(part.target, array_append(done.spans, named_struct(
                'start', done.chars + length(part.head),
                'end', done.chars + length(part.head) + length(part.body))), done.spans)),
        done -> done.spans)"""
    n_tokens = expr("aggregate(turns.tokens, 0L, (total, tokens) -> total + tokens)")
    text = array_join(
        transform("parts", lambda part: concat(part.head, part.body, lit(TURN_END))), ""
    )
    return windows_df.withColumns(
        {"parts": transform("turns", render_turn), "n_tokens": n_tokens}
    ).select(
        "conv_id",
        "window",
        text.alias("text"),
        "n_tokens",
        size("turns").alias("n_turns"),
        "n_repeated",
        expr(loss_spans_sql).alias("loss_spans"),
        (col("n_tokens") > budget.window_tokens).alias("over_budget"),
        "is_long",
    )


def _parse_windows(windows_df: DataFrame) -> DataFrame:
    new_turns = F.slice(parse_turns(col("text")), col("n_repeated") + 1, "n_turns")
    return windows_df.withColumn("turns", new_turns).withColumns(
        {
            "spelt": expr(
                r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')"
            ),
            "loss": array_join(extract_loss_texts(col("text"), col("loss_spans")), ""),
        }
    )


def _aggregate_digests(parsed_df: DataFrame) -> DataFrame:
    def digest_column(name: str) -> Column:
        return sha2(
            array_join(sort_array(collect_list(struct("window", name)))[name], ""), 256
        )

    return parsed_df.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        digest_column("spelt").alias("turns_sha256"),
        F.sum(length("loss")).alias("loss_chars"),
        digest_column("loss").alias("loss_sha256"),
        F.sum(length("text")).alias("formatted_chars"),
        count("*").alias("n_windows"),
        count_if("over_budget").alias("n_over_budget"),
    )


def _stream_digests(parsed_df: DataFrame, schema: StructType) -> DataFrame:
    """Like :func:`_aggregate_digests`, but holds only one batch of windows in memory. Spark's sort may spill."""
    count_cols = {
        "n_turns": size("turns"),
        "loss_chars": length("loss"),
        "formatted_chars": length("text"),
        "n_windows": lit(1),
        "n_over_budget": col("over_budget").cast("int"),
    }
    count_names = list(count_cols)
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_size(lengths(batch["spelt"]), SLICE_SIZE)
        )
        rows = (row for chunk in chunks for row in chunk.to_pylist())
        for _, windows in groupby(rows, lambda row: repr(row["conv_id"])):
            turns_hash, loss_hash, totals = (
                hashlib.sha256(),
                hashlib.sha256(),
                dict.fromkeys(count_names, 0),
            )
            for window in windows:
                turns_hash.update(window["spelt"])
                loss_hash.update(window["loss"])
                totals = {name: total + window[name] for name, total in totals.items()}
            row = {
                "conv_id": window["conv_id"],
                "turns_sha256": turns_hash.hexdigest(),
                "loss_sha256": loss_hash.hexdigest(),
            }
            yield pa.RecordBatch.from_pylist([row | totals], arrow_schema)

    binary_cols = {name: col(name).cast("binary") for name in ("spelt", "loss")}
    sort_keys = ["conv_id", "window"]
    prepared_df = parsed_df.withColumns(count_cols | binary_cols).select(
        *sort_keys, *count_cols, *binary_cols
    )
    return (
        prepared_df.repartition("conv_id")
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(digest_partition, schema)
    )
