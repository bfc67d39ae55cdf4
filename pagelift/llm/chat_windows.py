"""Assign conversation turns to training windows using only built-in Spark expressions.

Windows are packed greedily: each new window starts at the first turn that does not fit in the previous one. Short
conversations are collected into a single array. Long conversations stay as rows: each turn computes where a window
starting at it would end, and pointer doubling finds the window starts reachable from the first turn. Both strategies
produce the same windows. The input has a ``conversation`` column and an ``entry`` struct of ``turn``, ``role``,
``text`` and ``tokens``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    explode,
    expr,
    floor,
    lit,
    sort_array,
    spark_partition_id,
    struct,
)

from pagelift.operators import joins
from pagelift.operators.ordering import OrderedGroups
from pagelift.storage import observed, stage

#: A conversation is *long* if it exceeds either limit.
SHORT_TURNS, SHORT_BYTES = 2048, 8 * 2**20
_BLOCK_TURNS = 4096
_TURN_KEY = ["conversation", "position"]


@dataclass(frozen=True)
class TokenBudget:
    """Limits on the tokens per window and on the conversation history a window may repeat."""

    window_tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 256

    def __post_init__(self) -> None:
        if self.window_tokens < 1 or self.history_turns < 0:
            raise ValueError(
                "window_tokens must be positive, and history_turns must not be negative."
            )


def plan_windows(turns_df: DataFrame, budget: TokenBudget) -> DataFrame:
    """Return one row per window with its ``conv_id``, ``is_long`` flag and ``turns``.

    The first ``n_repeated`` turns are repeated context. ``window`` is the position of the first new turn in the
    conversation.
    """
    is_long = f"count(*) > {SHORT_TURNS} OR sum(octet_length(entry.text)) > {SHORT_BYTES} AS is_long"
    long_lookup = joins.Lookup.of(
        turns_df.groupBy("conversation")
        .agg(expr(is_long))
        .where("is_long")
        .select("conversation")
    )
    if not long_lookup.size_bytes:
        return _plan_windows_from_arrays(turns_df, budget)
    short_df, long_df = (
        joins.attach(turns_df, long_lookup, ["conversation"], how)
        for how in ("left_anti", "left_semi")
    )
    return _plan_windows_from_arrays(short_df, budget).unionByName(
        _plan_windows_from_rows(stage(long_df), budget)
    )


def _plan_windows_from_arrays(turns_df: DataFrame, budget: TokenBudget) -> DataFrame:
    """Plan windows for short conversations by collecting their turns into arrays.

    ``sums[i]`` is the prefix sum of tokens before turn ``i``, so a span's token count takes one subtraction. A span's
    repeated turns begin at ``history`` and its new turns at ``start``.
    """

    def fits_budget_sql(first: str, last: str) -> str:
        system_tokens = f"IF(system < {first}, turns[system].tokens, 0)"
        return f"{system_tokens} + sums[{last} + 1] - sums[{first}] <= {budget.window_tokens}"

    history_fits = f"h = i OR sums[i] - sums[h] <= {budget.history_tokens} AND {fits_budget_sql('h', 'i')}"
    history_start = f"filter(sequence(greatest(i - {budget.history_turns}, 0), i), h -> {history_fits})[0]"
    spans_sql = f"""aggregate(
        sequence(0, size(turns) - 1),
        CAST(array() AS array<struct<history: int, start: int>>),
        (spans, i) -> IF(
            {fits_budget_sql("try_element_at(spans, -1).history", "i")},
            spans,
            array_append(spans, named_struct('history', {history_start}, 'start', i))))"""
    windows_sql = """transform(spans, (span, number) -> named_struct(
        'window', bigint(span.start),
        'turns', concat(
            IF(system < span.history, array(turns[system]), array()),
            slice(turns, span.history + 1, coalesce(get(spans, number + 1).start, size(turns)) - span.history)),
        'n_repeated', IF(system < span.history, 1, 0) + span.start - span.history))"""
    conversations = turns_df.groupBy("conversation.conv_id").agg(
        sort_array(collect_list("entry")).alias("turns")
    )
    with_prefix_sums = conversations.selectExpr(
        "*",
        "aggregate(turns.tokens, array(0L), (sums, more) -> array_append(sums, element_at(sums, -1) + more)) AS sums",
        "int(nullif(array_position(turns.role, 'system'), 0) - 1) AS system",
    )
    return with_prefix_sums.selectExpr("*", f"{spans_sql} AS spans").selectExpr(
        "conv_id", "false AS is_long", f"inline({windows_sql})"
    )


def _plan_windows_from_rows(turns_df: DataFrame, budget: TokenBudget) -> DataFrame:
    """Plan windows for long conversations from token offsets, collecting at most one window of text per group."""
    indexed_turns = stage(_with_positions(turns_df))
    system_turns = indexed_turns.where("entry.role = 'system'").groupBy("conversation")
    system_turns = joins.Lookup.of(
        system_turns.agg(F.min(struct("position", "entry")).alias("system"))
    )
    system_tokens = "IF(system.position < position, system.entry.tokens, 0) AS pinned"
    offsets = indexed_turns.selectExpr(
        *_TURN_KEY, "before", "before + entry.tokens AS after"
    )
    offsets = joins.attach(offsets, system_turns, ["conversation"], "left").selectExpr(
        "* EXCEPT (system)", system_tokens
    )
    spans = stage(_spans(offsets, budget))
    window_turns = spans.join(
        _find_reachable_turns(spans), _TURN_KEY, "left_semi"
    ).selectExpr(
        "conversation",
        "position AS window",
        "history",
        "explode(sequence(history, stop - 1)) AS position",
    )
    sorted_turns = expr(
        "sort_array(collect_list(struct(position, entry))).entry AS turns"
    )
    windows = (
        window_turns.join(indexed_turns, _TURN_KEY)
        .groupBy("conversation", "window", "history")
        .agg(sorted_turns)
    )
    return joins.attach(windows, system_turns, ["conversation"], "left").selectExpr(
        "conversation.conv_id",
        "true AS is_long",
        "window",
        "IF(system.position < history, array_prepend(turns, system.entry), turns) AS turns",
        "int(IF(system.position < history, 1, 0) + window - history) AS n_repeated",
    )


def _with_positions(turns_df: DataFrame) -> DataFrame:
    """Add each turn's ``position`` and the cumulative token count ``before`` it.

    Turns are bucketed by turn number, falling back to range partitioning if duplicate turn numbers skew a block.
    """
    turns_df = turns_df.withColumn(
        "block", struct(floor(col("entry.turn") / _BLOCK_TURNS).alias("turns"))
    )
    if (
        joins.find_hot_groups(turns_df, ["conversation", "block"], joins.HOT_GROUP_ROWS)
        is not None
    ):
        # The input partition id breaks ties between exact duplicates and is as deterministic as the row itself.
        partitioned_df = turns_df.withColumn(
            "block", spark_partition_id()
        ).repartitionByRange("conversation", "entry", "block")
        turns_df = stage(partitioned_df.withColumn("block", spark_partition_id()))
    ordering = OrderedGroups(["conversation"], ["entry"], "block")
    return ordering.with_sums_before(
        turns_df, position=lit(1), before=col("entry.tokens")
    ).drop("block")


def _spans(offsets: DataFrame, budget: TokenBudget) -> DataFrame:
    """Compute the ``history`` and ``stop`` positions of the window that would start at each turn.

    ``stop`` is the turn containing the first token over budget. The range join that finds it is bucketed by
    ``window_tokens`` tokens, which limits each turn's fan-out to the number of turns a window can hold.
    """
    window_size = budget.window_tokens
    history_candidates = offsets.selectExpr(
        "conversation",
        f"explode(sequence(position, position + {budget.history_turns})) AS position",
        f"struct(position AS history, before AS origin, before + {window_size} - pinned AS limit) AS offer",
    )
    history_fits = (
        f"before - offer.origin <= {budget.history_tokens} AND after <= offer.limit"
    )
    valid_candidates = offsets.join(history_candidates, _TURN_KEY).where(
        f"offer.history = position OR {history_fits}"
    )
    starts = valid_candidates.groupBy(*_TURN_KEY, "after").agg(
        F.min("offer").alias("offer")
    )
    starts = starts.selectExpr(
        *_TURN_KEY, "offer.history", "greatest(offer.limit, after) AS limit"
    )

    conversation_ends = offsets.groupBy("conversation").agg(
        expr("count(*) AS stop"), expr("max(after) AS before")
    )
    stops = offsets.selectExpr("conversation", "position AS stop", "before", "after")
    stops = stops.unionByName(
        conversation_ends.selectExpr("*", f"before + {window_size} AS after")
    )
    stops = stops.selectExpr(
        "*",
        f"explode(sequence(before DIV {window_size}, (after - 1) DIV {window_size})) AS stretch",
    )
    joined = starts.selectExpr("*", f"limit DIV {window_size} AS stretch").join(
        stops, ["conversation", "stretch"]
    )
    return joined.where("before <= limit AND limit < after").select(
        *_TURN_KEY, "history", "stop"
    )


def _find_reachable_turns(spans: DataFrame) -> DataFrame:
    """Find the turns reachable from the first turn through ``stop`` pointers, using pointer doubling."""
    pointers = spans.selectExpr(*_TURN_KEY, "stop", "position = 0 AS is_reached")
    has_pending = True
    while has_pending:
        next_hops = pointers.selectExpr(
            "conversation", "position AS stop", "stop AS further"
        )
        doubled = pointers.join(next_hops, ["conversation", "stop"]).selectExpr(
            *_TURN_KEY, "further AS stop"
        )
        endpoints = explode(array_compact(array("position", "stop")))
        reached = pointers.where("is_reached").withColumn("position", endpoints)
        merged = doubled.unionByName(
            reached.drop("stop"), allowMissingColumns=True
        ).groupBy(*_TURN_KEY)
        merged = merged.agg(
            F.max("stop").alias("stop"), F.max("is_reached").alias("is_reached")
        )
        pointers, metrics = observed(
            stage, merged, open=expr("count_if(position = 0 AND stop IS NOT NULL)")
        )
        has_pending = metrics["open"] > 0
    return pointers.where("is_reached")
