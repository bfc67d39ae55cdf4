import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagelift.llm import quality, text_statistics
from pagelift.llm.logistic import Classifier
from pagelift.llm.tables import read_table
from pagelift.llm.text_statistics import TextBatch
from tests.llm import brute_force
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)

LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def make_document(seed: int) -> tuple[str, str | None]:
    """Return a text and its expected rejection reason, if any. The low-quality and toxic content is synthetic."""
    rng = random.Random(seed)
    words = generate_text(seed, 80 + seed % 150).split(" ")
    if seed % 7 == 0:
        return (
            " ".join(word + rng.choice(["###", "$$$"]) for word in words),
            "low_quality",
        )
    if seed % 7 == 1:
        words[::15] = rng.choices(["dolt", "oaf"], k=len(words[::15]))
        return " ".join(words), "toxic"
    return " ".join(words), None


@pytest.fixture(scope="module")
def model(spark):
    docs = [(n, make_document(n)[0]) for n in range(300)] + [
        (None, "no id"),
        (3, make_document(3)[0]),
        (400, None),
    ]
    labels = [
        (
            n,
            int(make_document(n)[1] != "low_quality"),
            int(make_document(n)[1] == "toxic"),
        )
        for n in range(300)
    ]
    labels += [(None, 1, 0), (2, 0, None), (3, None, None), (400, 0, 0), (999, 1, 1)]
    return quality.train(
        spark.createDataFrame(docs, DOCUMENT_SCHEMA),
        spark.createDataFrame(labels, LABEL_SCHEMA),
    )


def test_classifies_unseen_documents_correctly(spark, model):
    unseen = {n: make_document(n) for n in range(1000, 1200)}
    docs_df = spark.createDataFrame(
        [(n, text) for n, (text, _) in unseen.items()], DOCUMENT_SCHEMA
    )
    predictions = collect_sorted_rows(
        quality.score_documents(docs_df, model), "doc_id", "rejected_as", "kept"
    )
    assert predictions == [
        (n, reason, reason is None) for n, (_, reason) in unseen.items()
    ]
    assert collect_sorted_rows(quality.drop_rejected(docs_df, model)) == [
        (n, text) for n, (text, reason) in unseen.items() if not reason
    ]


def test_counts_and_base_rule_on_edge_case_texts(spark, model):
    vocab = [f"w{n}" for n in range(94)]
    boundary_cases = [
        vocab[:49],
        vocab[:50],
        vocab[:25] * 2 + vocab[44:],
        vocab[:25] * 2 + vocab[45:],
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *map(" ".join, boundary_cases),
        "a\n \na\n \na \n#*$%&|<>",
        generate_text(1, 300_000),
    ]
    scored_df = quality.score_documents(
        spark.createDataFrame([(None, text) for text in texts], DOCUMENT_SCHEMA), model
    )
    text_counts = [brute_force.text_counts(text) for text in texts]
    expected = [
        (*counts, counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        for counts in text_counts
    ]
    rows = collect_sorted_rows(scored_df, *COUNT_COLUMNS, "base_failed", "kept")
    assert [row[:-1] for row in rows] == sort_rows(expected)
    assert not any(base_failed and kept for *_, base_failed, kept in rows)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("ab é\n\r\x1c#", max_size=40), min_size=1))
def test_counts_match_brute_force(texts):
    batch = TextBatch.of(pa.array(["left out", *texts])[1:])
    assert list(zip(*(getattr(batch, name)() for name in COUNT_COLUMNS))) == list(
        map(brute_force.text_counts, texts)
    )
    last_text_ngrams = TextBatch.of(pa.array(texts[-1:])).hashed_grams()
    for [(rows, buckets)], [(_, expected)] in zip(
        batch.hashed_grams(), last_text_ngrams
    ):
        assert buckets[rows == len(texts) - 1].tolist() == expected.tolist()


@pytest.mark.parametrize("labels", [[], [(0, 1, 0), (1, 1, None)]])
def test_falls_back_to_base_rule_without_labels_for_both_classes(spark, labels):
    docs_df = spark.createDataFrame(
        [(0, generate_text(0, 90)), (1, "too short")], DOCUMENT_SCHEMA
    )
    scored_df = quality.score_documents(
        docs_df, quality.train(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    )
    assert collect_sorted_rows(scored_df, "doc_id", "quality_probability", "kept") == [
        (0, None, True),
        (1, None, False),
    ]


def test_calibration_corrects_an_overconfident_classifier():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(20_000, 1))
    true_model = Classifier(np.array([1.0]), -1.0)
    labels = (rng.random(len(features)) < true_model.probabilities(features)).astype(
        int
    )
    calibrated = Classifier(np.array([6.0]), 0.0).calibrated(features, labels)
    assert (
        np.abs(
            calibrated.probabilities(features) - true_model.probabilities(features)
        ).max()
        < 0.03
    )


def test_held_out_accuracy_on_sample_tables(spark, test_data):
    docs_df, labels_df = (
        read_table(spark, str(test_data / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = quality.train(docs_df, labels_df.where("doc_id % 2 = 0"))
    scored_df = quality.score_documents(
        docs_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id"), model
    ).where("NOT base_failed")
    recall_df = scored_df.selectExpr(
        "avg(IF(quality = 1 AND toxic = 0, int(kept), NULL))",
        "avg(IF(quality = 0, int(NOT kept), NULL))",
        "avg(IF(toxic = 1, int(NOT kept), NULL))",
    )
    assert min(recall_df.first()) > 0.97


def test_features_are_independent_of_chunk_size(monkeypatch):
    texts = pa.array(
        [text or "" for text in EDGE_CASE_TEXTS] + [generate_text(1, 300), "abab" * 50]
    )
    labelled_batch = pa.record_batch(
        {"text": texts, "quality": [0, 1] * 6, "toxic": [1, None, 0] * 4}
    )

    def compute_features() -> tuple:
        sums = pa.Table.from_batches(quality._sum_by_bucket([labelled_batch]))
        return (
            sums,
            quality.FeatureSpace(sums["bucket"].to_pylist())
            .matrix(TextBatch.of(texts))
            .tolist(),
        )

    expected = compute_features()
    monkeypatch.setattr(text_statistics, "_CHARACTERS_AT_ONCE", 7)
    assert compute_features() == expected
