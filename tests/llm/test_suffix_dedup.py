import os
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagelift.llm import sorted_runs, suffix_dedup, suffix_runs
from pagelift.llm.suffix_runs import SPAN_DTYPE, RunBuffer, SortPlan
from tests.llm import brute_force
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    sort_rows,
    get_physical_plan,
    generate_text,
    collect_sorted_rows,
)

SORTED_RUNS_STRATEGY = st.lists(
    st.lists(st.text("ab\0", max_size=6).map(str.encode), min_size=1).map(sorted),
    max_size=9,
)


def compute_lcp_array(strings: list[bytes]) -> list[int]:
    return [len(os.path.commonprefix(pair)) for pair in zip([b"", *strings], strings)]


def merged(runs: list[list[bytes]]) -> tuple[list[bytes], list[int]]:
    strings = [string for run in runs for string in run]
    order, lcps = sorted_runs.merge_runs(
        strings,
        [lcp for run in runs for lcp in compute_lcp_array(run)],
        list(map(len, runs)),
    )
    return [strings[index] for index in order], lcps


@settings(max_examples=300, deadline=None)
@given(SORTED_RUNS_STRATEGY)
def test_merge_runs_returns_sorted_order_and_lcps(runs):
    strings, lcps = merged(runs)
    assert strings == sorted(string for run in runs for string in run)
    assert (
        lcps == compute_lcp_array(strings) == sorted_runs.compute_lcps(strings).tolist()
    )
    assert (
        sorted_runs.front_decode(
            sorted_runs.front_code(strings, lcps), lcps, list(map(len, strings))
        )
        == strings
    )


def test_merge_does_not_recompare_known_prefixes(monkeypatch):
    matched_lengths = []
    original_play = sorted_runs._play

    def play_spy(strings, left, right, lcp):
        result = original_play(strings, left, right, lcp)
        matched_lengths.append(result[2] - lcp)
        return result

    monkeypatch.setattr(sorted_runs, "_play", play_spy)
    runs = [
        sorted(b"x" * 100 + word.encode() for word in generate_text(seed, 200).split())
        for seed in range(7)
    ]
    _, lcps = merged(runs)
    assert sum(matched_lengths) == sum(lcps) - sum(
        sum(compute_lcp_array(run)) for run in runs
    )


def sort_in_process(
    texts: list[str], plan: SortPlan, num_runs: int
) -> dict[int, list[bytes]]:
    ranges = defaultdict(list)
    for run_index in range(num_runs):
        run = RunBuffer(plan)
        for doc_id in range(run_index, len(texts), num_runs):
            if len(data := texts[doc_id].encode()) >= plan.window:
                run.add([data], np.array([(doc_id, 0, 0, len(data))], SPAN_DTYPE))
        for range_id, block in run.blocks():
            ranges[range_id].append(block)
        ranges[None].append(run.settled())
    return ranges


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([generate_text(n, n) for n in range(1, 9)] + list("ab\0é")),
            max_size=12,
        ).map("".join)
    ),
    st.sampled_from([1, 5, 9, 24, 40]),
    st.integers(1, 3),
    st.integers(0, 2),
)
def test_duplicate_spans_match_brute_force_for_any_sort_plan(
    texts, window, num_runs, hot_levels
):
    plan = SortPlan(window)
    samples = [text.encode() for text in texts if len(text.encode()) >= window]
    for level in range(min(hot_levels, len(plan.strides) - 1)):
        cores = sorted(
            {core for core in plan._sorted_cores(samples) if core[0] == level}
        )
        plan = SortPlan(window, plan.hot_cores | frozenset(cores[::2]))
    plan = SortPlan(
        window, plan.hot_cores, tuple(sorted(set(plan._sorted_cores(samples)[::7])))
    )

    ranges = sort_in_process(texts, plan, num_runs)
    spans = [
        *ranges.pop(None),
        *(
            suffix_runs.find_repeats_in_range(blocks, window)
            for blocks in ranges.values()
        ),
    ]
    actual = {
        (doc, offset)
        for doc, _, start, end in np.concatenate(spans).tolist()
        for offset in range(start, end)
    }
    expected = enumerate(brute_force.remove_duplicate_spans(texts, window))
    assert actual == {
        (doc, offset)
        for doc, (removed_spans, _) in expected
        for start, end in removed_spans
        for offset in range(start, end)
    }


def test_passage_shared_by_all_documents_does_not_skew_ranges():
    texts = [
        f"{generate_text(seed, 12)} {generate_text(-1, 24)} {generate_text(seed + 10_000, 12)}"
        for seed in range(2, 1500)
    ]
    plan = SortPlan.fit(200, [text.encode() for text in texts[::4]], 24)
    ranges = sort_in_process(texts, plan, 1)
    sizes = [
        len(suffix_runs._unpack_block(blocks[0])[0])
        for range_id, blocks in ranges.items()
        if range_id is not None
    ]
    assert plan.hot_cores and max(sizes) < 0.1 * sum(sizes)


@pytest.mark.parametrize(("window", "max_ranges"), [(200, 1000), (200, 3), (30, 3)])
def test_remove_repeats_matches_brute_force(spark, monkeypatch, window, max_ranges):
    monkeypatch.setattr(suffix_dedup, "MAX_RANGES", max_ranges)
    monkeypatch.setattr(suffix_dedup, "RUN_SEGMENTS", 300)
    monkeypatch.setattr(suffix_dedup, "RANGE_BYTES", 20_000)
    shared = generate_text(1, 120).encode("ascii", "ignore").decode()
    long_text = generate_text(2, 25_000)
    texts = [
        f"{generate_text(seed, 40)}{shared[seed : seed * 9]}{generate_text(-seed, seed)}"
        for seed in range(10, 70)
    ]
    texts += [
        f"<{shared[-window:]}>",
        f"[{shared[-window:]}]",
        f"({shared[: window - 1]})",
        "ab" * 150,
        "z" * window,
    ]
    texts += [
        long_text,
        long_text[60_000:63_000],
        "y" * 70_000,
        f"é{shared[:window]}é",
        f"©{shared[:window]}è",
        *EDGE_CASE_TEXTS,
    ]
    texts += [long_text[:window][: window // 2], long_text[:window][window // 2 :]]
    rows = [*enumerate(texts), *[(1000, generate_text(3, 80))] * 4]
    rows += [(doc_id, generate_text(7, 90)) for doc_id in range(0, 90, 3)]
    rows += [
        (None, generate_text(4, 80)),
        (None, generate_text(5, 80)),
        (0, generate_text(6, 80)),
    ]

    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len((text or "").encode()) - len(kept_bytes),
            removed_spans,
            kept_bytes,
        )
        for (doc_id, text), (removed_spans, kept_bytes) in zip(
            rows, brute_force.remove_duplicate_spans([text for _, text in rows], window)
        )
    ]
    actual = suffix_dedup.remove_repeats(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), window
    ).collect()
    assert sort_rows(
        (
            row.doc_id,
            row.n_bytes,
            row.n_removed,
            list(map(tuple, row.removed_spans)),
            row.kept_bytes,
        )
        for row in actual
    ) == sort_rows(expected)


def test_repartition_blocks_forwards_two_copies_per_segment():
    [block] = sort_in_process([generate_text(1, 300)], SortPlan(200), 1)[0]
    repartitioned, resolved_spans = suffix_runs.repartition_blocks([block] * 9, 200, 4)
    num_segments = len(suffix_runs._unpack_block(block)[0])
    assert (
        sum(
            len(suffix_runs._unpack_block(sub_block)[0])
            for _, sub_block in repartitioned
        ),
        len(resolved_spans),
    ) == (2 * num_segments, 7 * num_segments)


def test_blocks_and_spans_are_shuffled_once_each(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "stage", lambda df: df)
    spans_df = suffix_dedup.find_repeated_spans(
        spark.createDataFrame([(1, generate_text(1, 3000))], DOCUMENT_SCHEMA)
    )
    assert get_physical_plan(spans_df).count("Exchange") == 2


def test_deduplicates_long_text_with_thousands_of_repeats(spark):
    shared = "".join(map(str, range(120)))
    unique_texts = [generate_text(seed, 40) for seed in range(3000)]
    text = shared.join(unique_texts)
    [(removed_spans, kept_bytes)] = brute_force.remove_duplicate_spans([text], 200)
    actual = suffix_dedup.remove_repeats(
        spark.createDataFrame([(1, text)], DOCUMENT_SCHEMA)
    ).first()
    assert (list(map(tuple, actual.removed_spans)), actual.kept_bytes) == (
        removed_spans,
        kept_bytes,
    )


def test_drop_repeats_preserves_utf8_boundaries_and_unaffected_rows(spark):
    shared = "".join(map(str, range(120)))
    rows = [
        (1, f"aé{shared}éb", 0),
        (2, f"c©{shared}èd", 0),
        (3, f"{shared} ", 0),
        (4, None, 7),
        (5, "", None),
    ]
    docs_df = spark.createDataFrame(rows, f"{DOCUMENT_SCHEMA}, n_chars bigint")
    deduplicated_df = suffix_dedup.drop_repeats(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduplicated_df) == [
        (1, "ab", 2),
        (2, "cd", 2),
        (4, None, 7),
        (5, "", None),
    ]
