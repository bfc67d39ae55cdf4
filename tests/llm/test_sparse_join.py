import pytest

from pagelift.llm import sparse_join
from pagelift.llm.simhash import drop_near_duplicates
from pagelift.llm.suffix_dedup import remove_repeats
from pagelift.operators import joins
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    get_physical_plan,
    generate_text,
    collect_sorted_rows,
)

JOIN_KEYS = ["number", "name"]


@pytest.fixture
def tables(spark, monkeypatch):
    """Return a left table with duplicate and null keys, and a sparse right table above the broadcast threshold."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    left_df = spark.range(4000, numPartitions=2).selectExpr(
        "id", "nullif(id % 3000, 0) AS number", "'a' AS name"
    )
    right_df = spark.range(70, numPartitions=2).selectExpr(
        "nullif(id DIV 2 * 100, 0) AS number", "'a' AS name", "id n"
    )
    return left_df, right_df


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "words", [1, 5, 2**19], ids=["no sieve", "crowded sieve", "roomy sieve"]
)
def test_sparse_join_matches_regular_join(tables, monkeypatch, how, words):
    monkeypatch.setattr(sparse_join, "SIEVE_WORDS", words)
    left_df, right_df = tables
    assert collect_sorted_rows(
        sparse_join.attach_sparse(left_df, right_df, JOIN_KEYS, how)
    ) == collect_sorted_rows(left_df.join(right_df, JOIN_KEYS, how))


def test_unmatched_rows_are_not_shuffled(tables, monkeypatch):
    shuffled_counts = []
    original_attach = joins.attach

    def spy_attach(df, *args):
        shuffled_counts.append(df.count())
        return original_attach(df, *args)

    monkeypatch.setattr(joins, "attach", spy_attach)
    left_df, right_df = tables
    sparse_join.attach_sparse(left_df, right_df, JOIN_KEYS, "left")
    assert shuffled_counts == [left_df.join(right_df, JOIN_KEYS, "left_semi").count()]


@pytest.mark.parametrize("operator", [drop_near_duplicates, remove_repeats])
def test_deduplication_applies_results_without_shuffling_documents(spark, operator):
    docs_df = spark.createDataFrame(
        [(n, generate_text(n % 30, 80)) for n in range(33)], DOCUMENT_SCHEMA
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(operator(docs_df))
