import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagelift.llm import alignment, decontamination
from pagelift.llm.alignment import Sequences, Words, align
from pagelift.operators import joins
from pagelift.sinks.tables import read_published
from pagelift.storage import checkpoint
from tests.llm import brute_force
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
SEQUENCE_STRATEGY = st.lists(st.integers(1, 4), max_size=25)
PREAMBLE = "which among these several statements holds"


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(SEQUENCE_STRATEGY, SEQUENCE_STRATEGY), min_size=1))
def test_alignment_matches_brute_force(pairs):
    alignments = align(
        *(Sequences.of(pa.array(side, pa.list_(pa.int64()))) for side in zip(*pairs))
    )
    for (item, passage), score, start, stop in zip(pairs, *alignments):
        assert score == brute_force.alignment_score(item, passage)
        assert score == brute_force.alignment_score(item, passage[start:stop])


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text("abé 日.", max_size=30), min_size=1), st.integers(1, 9))
def test_tokenization_is_independent_of_chunk_size(texts, chunk_size):
    expected = Words.of(pa.array(texts))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(alignment, "_CHARACTERS_AT_ONCE", chunk_size)
        assert [column.tolist() for column in Words.of(pa.array(texts))] == [
            column.tolist() for column in expected
        ]


def test_word_hashes_ignore_case_punctuation_and_batch_position():
    words = Words.of(pa.array(["", "École—“Ｇroß” 日本 42!", "école groß\n日 本 42"]))
    assert words.rows.tolist() == [1] * 5 + [2] * 5
    assert (
        words.hashes[:5].tolist() == words.hashes[5:].tolist()
        and len(set(words.hashes)) == 5
    )
    assert Words.of(pa.array(["école"])).hashes[0] == words.hashes[0]


@pytest.mark.parametrize("broadcast_bytes", [2**25, 0])
def test_flags_only_contaminated_documents(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    items = {
        n: generate_text(1000 + n, size)
        for n, size in enumerate([12, 30, 30, 30, 30, 60, 30, 40])
    }
    items[8] = " ".join(f"term{i}" for i in range(30))
    words = {n: text.split() for n, text in items.items()}
    # Synthetic leaks: verbatim, uppercased, reworded, shortened, padded, partial and reordered.
    copies = {
        0: items[0],
        1: " - ".join(words[1]).upper(),
        2: " ".join("other" if i % 4 == 3 else word for i, word in enumerate(words[2])),
        3: " ".join(word for i, word in enumerate(words[3]) if i % 6),
        4: " ".join(
            f"{word} um" if i % 4 == 0 else word for i, word in enumerate(words[4])
        ),
        5: " ".join(words[5][20:35]),
        6: " ".join(words[6][15:] + words[6][:15]),
    }
    contaminated = [
        (n, f"{generate_text(n, 200)} {copy}\n{generate_text(n + 50, 40)}", n)
        for n, copy in copies.items()
    ]
    contaminated += [
        (n, f"{generate_text(n, 30)} {items[7]}", 7) for n in range(100, 160)
    ]
    contaminated += [
        (
            11,
            " ".join(
                "other" if i % 3 == 2 else word for i, word in enumerate(words[8])
            ),
            8,
        )
    ]
    contaminated += [
        (None, items[0], 0),
        contaminated[1],
        (10, f"{generate_text(10, 100_000)} {copies[2]}", 2),
    ]
    clean = [
        (n, f"{generate_text(n, 150)} {PREAMBLE} {' '.join(words[5][:4])}")
        for n in range(200, 300)
    ]
    clean += [(0, text) for text in EDGE_CASE_TEXTS] + [
        (None, " ".join(sorted(words[6])))
    ]
    benchmark = [*items.items(), (90, items[0]), (91, None), (92, ""), (93, "the of")]
    benchmark += [
        (n, f"{PREAMBLE} {generate_text(2000 + n, 16)}") for n in range(300, 330)
    ]

    docs_df = spark.createDataFrame(
        [row[:2] for row in contaminated] + clean, DOCUMENT_SCHEMA
    )
    flagged = decontamination.flag_contaminated(
        docs_df, spark.createDataFrame(benchmark, BENCHMARK_SCHEMA)
    ).collect()
    expected = [(*row, True, 1) for row in contaminated] + [
        (*row, None, False, 0) for row in clean
    ]
    assert sort_rows(
        (r.doc_id, r.text, r.item_id, r.contaminated, r.n_items) for r in flagged
    ) == sort_rows(expected)
    exact_matches = {
        (r.similarity, r.text[r.match_start : r.match_end])
        for r in flagged
        if r.item_id in (0, 7)
    }
    assert exact_matches == {(1, items[n].strip(".,")) for n in (0, 7)}


def test_drop_contaminated_preserves_clean_rows(spark):
    benchmark_df = spark.createDataFrame(
        [(None, generate_text(1, 20)), (2, generate_text(2, 20))], BENCHMARK_SCHEMA
    )
    clean = [(1, generate_text(3, 90)), (1, generate_text(3, 90)), (None, None)]
    docs_df = spark.createDataFrame(
        [
            *clean,
            (1, generate_text(1, 20)),
            (4, f"{generate_text(1, 20)} {generate_text(2, 20)}"),
        ],
        DOCUMENT_SCHEMA,
    )
    assert collect_sorted_rows(
        decontamination.drop_contaminated(docs_df, benchmark_df)
    ) == sort_rows(clean)
    assert (
        decontamination.drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 5
    )


@pytest.mark.parametrize("broadcast_bytes", [2**25, 0])
def test_shared_text_matches_every_item_that_contains_it(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)

    def make_problem(seed: int, positions: tuple[int, ...], number: int) -> str:
        return " ".join(
            str(number) if i in positions else word
            for i, word in enumerate(generate_text(seed, 40).split())
        )

    # Synthetic items: questions about one passage, problems that differ only in numbers, and 13- and 12-word prefixes.
    templates = [
        lambda n: f"{generate_text(1, 80)} ask{n} about{n} this{n}",
        lambda n: make_problem(2, (20,), n),
        lambda n: make_problem(3, (8, 16, 24, 32), n),
        lambda n: f"{generate_text(4, 13)} ask{n} about{n} this{n}",
        lambda n: f"{generate_text(5, 12)} ask{n} about{n} this{n}",
    ]
    items = {
        100 * i + n: template(100 * i + n)
        for i, template in enumerate(templates)
        for n in range(25)
    }
    texts = [
        f"{generate_text(10 + i, 60)} {template(999)} {generate_text(20 + i, 60)}"
        for i, template in enumerate(templates)
    ]
    docs_df = spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA)
    flagged_df = decontamination.flag_contaminated(
        docs_df, spark.createDataFrame(list(items.items()), BENCHMARK_SCHEMA)
    )
    assert collect_sorted_rows(
        flagged_df, "doc_id", "n_items", "item_id", "similarity"
    ) == [
        (0, 25, 0, 80 / 83),
        (1, 25, 100, 77 / 80),
        (2, 25, 200, 68 / 80),
        (3, 25, 300, 13 / 16),
        (4, 25, 400, 12 / 15),
    ]


def test_detects_edited_copies_with_only_common_word_pairs(spark):
    # Synthetic data: none of the word pairs is rare, and one copy retains the most frequent pairs.
    words = [f"word{i}" for i in range(24)]
    copies = [
        " ".join("other" if i % 3 == offset else word for i, word in enumerate(words))
        for offset in range(3)
    ]
    clean = [f"{word} " * (50 if i % 3 == 2 else 200) for i, word in enumerate(words)]
    docs_df = spark.createDataFrame(list(enumerate(copies + clean)), DOCUMENT_SCHEMA)
    clean_df = decontamination.drop_contaminated(
        docs_df, spark.createDataFrame([(1, " ".join(words))], BENCHMARK_SCHEMA)
    )
    assert collect_sorted_rows(clean_df, "text") == sort_rows(zip(clean))


def test_shared_passage_is_aligned_once_per_document(spark, monkeypatch):
    def spy_aligned(*args):
        alignments.append(checkpoint(original_aligned(*args)))
        return alignments[0]

    alignments = []
    original_aligned = decontamination._aligned
    monkeypatch.setattr(decontamination, "_aligned", spy_aligned)
    items = [(n, f"{generate_text(1, 80)} ask{n} about{n} this{n}") for n in range(100)]
    docs = [
        (
            n,
            f"{generate_text(100 + n, 50)} {generate_text(1, 80)} {generate_text(400 + n, 50)}",
        )
        for n in range(200)
    ] + [(200, items[7][1])]
    flagged_df = decontamination.flag_contaminated(
        *map(spark.createDataFrame, (docs, items), (DOCUMENT_SCHEMA, BENCHMARK_SCHEMA))
    )
    expected = [(n, 100, 0, 80 / 83) for n in range(200)] + [(200, 100, 7, 1.0)]
    assert collect_sorted_rows(
        flagged_df, "doc_id", "n_items", "item_id", "similarity"
    ) == sort_rows(expected)
    assert alignments[0].count() <= len(docs) + len(items)


def test_short_items_are_matched_if_rare_and_otherwise_reported_as_skipped(
    spark, tmp_path, caplog
):
    items = [
        (1, "quaint zephyr vexed jumbo"),
        (2, "Quixotic, wombat!"),
        (3, "the of"),
        (4, "zephyr"),
        (5, None),
    ]
    docs = [
        (n, f"{generate_text(n, 300)} {text or ''} {generate_text(n + 9, 300)}")
        for n, text in items
    ]
    input_dfs = map(
        spark.createDataFrame, (docs, items), (DOCUMENT_SCHEMA, BENCHMARK_SCHEMA)
    )
    clean_df = decontamination.drop_contaminated(*input_dfs, skipped_path=str(tmp_path))
    assert (
        collect_sorted_rows(clean_df, "doc_id")
        == collect_sorted_rows(read_published(spark, str(tmp_path)), "item_id")
        == [(3,), (4,), (5,)]
    )
    assert "3 benchmark items" in caplog.text
