import random

import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from pagelift.llm import byte_bpe, token_counts
from pagelift.llm.queries import BYTE_RANKS, PIECE_MODEL
from pagelift.llm.tables import resolve_tokenizer_path
from pagelift.llm.token_counts import PieceModel, count_tokens
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    sort_rows,
    get_physical_plan,
    generate_text,
    collect_sorted_rows,
)

LONG_TEXTS = [
    generate_text(1, 60_000),
    "a" * 100_001,
    " " * 3_000 + "x",
    "=-" * 5_000,
    "".join(random.Random(2).choices("acgt", k=30_000)),
    "語" * 700,
]
TEXTS = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *LONG_TEXTS]
TEXT_STRATEGY = st.text() | st.text("aeinrst  \n'1é▁")


def build_reference_encoding(tokens: list[bytes]) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(tokens)}
    return tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def pieces():
    path = resolve_tokenizer_path(PIECE_MODEL)
    return PieceModel.load(path), sentencepiece.SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def encoders():
    tokens = byte_bpe.read_tokens(resolve_tokenizer_path(BYTE_RANKS))
    return byte_bpe.Encoder(tokens), build_reference_encoding(tokens)


def test_token_counts_match_sentencepiece(spark, pieces):
    docs_df = spark.createDataFrame([(None, text) for text in TEXTS], DOCUMENT_SCHEMA)
    counts_df = count_tokens(docs_df, resolve_tokenizer_path(PIECE_MODEL))
    counts = [len(pieces[1].encode(text or "")) for text in TEXTS]
    expected = [
        (text, len((text or "").encode()), count, count > 4096)
        for text, count in zip(TEXTS, counts)
    ]
    assert collect_sorted_rows(
        counts_df, "text", "n_bytes", "n_tokens", "over_limit"
    ) == sort_rows(expected)
    assert "Exchange" not in get_physical_plan(counts_df)


@settings(max_examples=500, deadline=None)
@given(texts=st.lists(TEXT_STRATEGY))
def test_token_counts_match_sentencepiece_for_arbitrary_text(pieces, texts):
    model, reference = pieces
    counts = token_counts._WordCountCache(model).of_texts(
        pa.array(["sliced off ", *texts])[1:]
    )
    assert counts.tolist() == [len(reference.encode(text)) for text in texts]


def test_word_count_cache_is_reused_across_tasks(spark, monkeypatch):
    cache_misses = spark.sparkContext.accumulator(0)
    original_count = token_counts.PieceModel.count
    monkeypatch.setattr(
        token_counts.PieceModel,
        "count",
        lambda model, word: cache_misses.add(1) or original_count(model, word),
    )
    num_tasks = 6 * spark.sparkContext.defaultParallelism
    docs_df = spark.range(num_tasks, numPartitions=num_tasks).selectExpr(
        "'word' AS text"
    )
    assert (
        collect_sorted_rows(
            token_counts.count_tokens(docs_df, resolve_tokenizer_path(PIECE_MODEL)),
            "n_tokens",
        )
        == [(1,)] * num_tasks
    )
    assert 0 < cache_misses.value < num_tasks


def test_word_count_cache_size_is_bounded(pieces, monkeypatch):
    monkeypatch.setattr(token_counts, "_CACHED_WORDS", 50)
    model, reference = pieces
    cache = token_counts._WordCountCache(model)
    for text in (generate_text(seed, 300) for seed in range(5)):
        assert cache.of_texts(pa.array([text])).tolist() == [
            len(reference.encode(text))
        ]
        assert len(cache) + len(cache.older) <= 100


def test_token_ids_match_tiktoken_and_round_trip(spark, encoders):
    path = resolve_tokenizer_path(BYTE_RANKS)
    docs_df = spark.createDataFrame([(None, text) for text in TEXTS], DOCUMENT_SCHEMA)
    decoded_df = byte_bpe.decode(byte_bpe.encode(docs_df, path), path)
    expected = [
        (text, encoders[1].encode_ordinary(text or ""), (text or "").encode())
        for text in TEXTS
    ]
    assert collect_sorted_rows(decoded_df, "text", "token_ids", "decoded") == sort_rows(
        expected
    )
    assert "Exchange" not in get_physical_plan(decoded_df)


@settings(max_examples=100, deadline=None)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1))
def test_encoding_matches_tiktoken_for_arbitrary_text(encoders, texts):
    encoder, reference = encoders
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        reference.encode_ordinary(text) for text in texts
    ]


def test_pretokenization_matches_tiktoken_across_code_points(encoders):
    encoder, reference = encoders
    code_points = [*range(0xD800), *range(0xE000, 0x34000), *range(0xE0000, 0xE0200)]
    samples = [
        f"{chr(code_point)}'s {chr(code_point)}\n\n" for code_point in code_points
    ]
    texts = [
        "".join(samples[start : start + 64]) for start in range(0, len(samples), 64)
    ]
    actual = encoder.encode(pa.array(texts)).to_pylist()
    assert [
        hex(ord(text[0]))
        for text, ids in zip(texts, actual)
        if ids != reference.encode_ordinary(text)
    ] == []


@pytest.mark.parametrize("seed", range(8))
def test_merges_that_create_lower_rank_pairs_match_tiktoken(seed):
    rng = random.Random(seed)
    merged_tokens = sorted(
        {"".join(rng.choices("ab", k=rng.randint(2, 6))).encode() for _ in range(60)}
    )
    rng.shuffle(merged_tokens)
    tokens = [bytes([byte]) for byte in range(256)] + merged_tokens
    texts = [
        "".join(rng.choices("ab", [3, 1], k=size))
        for size in (*range(1, 40), 300, 1024, 1025, 2500)
    ]
    expected = [
        build_reference_encoding(tokens).encode_ordinary(text) for text in texts
    ]
    assert byte_bpe.Encoder(tokens).encode(pa.array(texts)).to_pylist() == expected


def test_null_and_unknown_ids_decode_to_null(spark):
    token_id_lists = [None, [], [64, None], [-1], [50_256], [64, 65]]
    df = spark.createDataFrame(enumerate(token_id_lists), "n int, token_ids array<int>")
    decoded_df = byte_bpe.decode(df, resolve_tokenizer_path(BYTE_RANKS))
    assert [value for _, value in collect_sorted_rows(decoded_df, "n", "decoded")] == [
        None,
        b"",
        None,
        None,
        None,
        b"ab",
    ]
