import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_size
from tokenizers import Tokenizer

from pagelift.llm import chunked_bpe, word_bpe
from pagelift.llm.batches import to_string_array, flat_bytes
from pagelift.llm.chunks import split_into_chunks, reencode_boundaries
from pagelift.llm.queries import WORD_TOKENIZER
from pagelift.llm.tables import resolve_tokenizer_path
from pagelift.llm.word_bpe import WordBpe
from pagelift.operators import joins
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)

# Fragments whose pre-tokenization, lowercasing or Unicode composition depends on the surrounding text.
EDGE_CASE_FRAGMENTS = [*"'''srelvd !<|>1 \nΣİé\u0301\u0323한\u11a8", "ing", "th"]
EDGE_CASE_FRAGMENTS += ["<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>"]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=40
).map("".join)


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(WORD_TOKENIZER)


@pytest.fixture(scope="module")
def model(path):
    return WordBpe(path)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def encode_with_reference(tokenizer, texts: list) -> list[list[int]]:
    return [
        enc.ids
        for enc in tokenizer.encode_batch_fast(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def encode_in_chunks(model, text: str, split_offsets: list[int]) -> list[int]:
    """Return the token IDs from encoding the normalized text in chunks split at the given character offsets."""
    normalized = model.normalize(pa.array([text]))
    data = flat_bytes(normalized)
    normalized_text = normalized[0].as_py()
    boundaries = sorted(
        len(normalized_text[:offset].encode()) for offset in split_offsets
    )
    chunk_tokens = model.encode(
        to_string_array(data, np.diff(boundaries, prepend=0, append=len(data)))
    )
    return reencode_boundaries(
        model,
        data,
        chunk_tokens.values.to_numpy(),
        chunk_tokens.offsets.to_numpy()[1:-1],
    ).tolist()


def test_unicode_encoding_matches_reference(model, library):
    code_points = [
        cp
        for cp in [*range(0x20000), *range(0x20000, 0x110000, 61)]
        if not 0xD800 <= cp < 0xE000
    ]
    texts = [
        " ".join(f"a{chr(cp)}\u0334" for cp in code_points[i : i + 500])
        for i in range(0, len(code_points), 500)
    ]
    assert model.encode(
        model.normalize(pa.array(texts))
    ).to_pylist() == encode_with_reference(library, texts)


def test_long_word_encoding_matches_reference(model, library):
    rng = random.Random(0)
    alphabets = ("a", "ah", "!.", "etaoinshré")
    texts = [
        "".join(rng.choices(letters, k=size))
        for letters in alphabets
        for size in (64, 65, 9999)
    ]
    assert model.encode(
        model.normalize(pa.array(texts))
    ).to_pylist() == encode_with_reference(library, texts)


@settings(max_examples=500, deadline=None)
@given(TEXT_STRATEGY, st.lists(st.integers(0, 60), min_size=1, max_size=8))
def test_boundary_reencoding_matches_reference_for_any_split(
    model, library, text, split_offsets
):
    assert [encode_in_chunks(model, text, split_offsets)] == encode_with_reference(
        library, [text]
    )


def test_reencoding_window_expands_until_tokens_match(model, library, monkeypatch):
    windows, original_encode = [], model.encode
    monkeypatch.setattr(
        model,
        "encode",
        lambda texts: windows.append(texts.to_pylist()) or original_encode(texts),
    )
    text = "far before it!'sab cd ef gh ij and far behind"
    assert [encode_in_chunks(model, text, [text.index("'")])] == encode_with_reference(
        library, [text]
    )
    assert [window.strip() for [window] in windows[1:]] == [
        "it!'sab cd",
        "it!'sab cd ef gh ij",
    ]


def test_chunk_boundaries_are_content_defined():
    passage = generate_text(1, 30_000)
    texts = [passage, f"{generate_text(2, 77)} {passage} {generate_text(3, 50)}"]
    chunks = [set(), set()]
    for row, start, size in zip(*split_into_chunks(pa.array(texts), 256)):
        chunks[row].add(texts[row].encode()[start : start + size].decode())
    assert len(chunks[0]) > 400 and len(chunks[0] - chunks[1]) <= 3


@settings(max_examples=200, deadline=None)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=4), st.integers(1, 30))
def test_encoding_by_section_matches_full_text_encoding(
    model, library, texts, section_bytes
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(chunked_bpe, "SECTION_BYTES", section_bytes)
        actual = chunked_bpe._map_sections(
            model, pa.array(texts), lambda normalized, *_: model.encode(normalized)
        )
    assert actual.to_pylist() == encode_with_reference(library, texts)


@pytest.mark.parametrize("broadcast_bytes, section_bytes", [(2**25, 2**21), (0, 1000)])
def test_document_round_trip_matches_reference(
    spark, path, library, monkeypatch, broadcast_bytes, section_bytes
):
    monkeypatch.setattr(chunked_bpe, "SECTION_BYTES", section_bytes)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "HOT_GROUP_ROWS", 10)
    rng = random.Random(0)
    passages = [
        generate_text(1, 300),
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=3000)),
        "".join(rng.choices("日本語のテキスト", k=900)),
    ]
    texts = [
        f"{generate_text(n, n)}{passages[n % 3]}{generate_text(n + 1, n % 5)}"
        for n in range(45)
    ]
    rows = [
        *enumerate(
            [
                *texts,
                *EDGE_CASE_TEXTS,
                generate_text(2, 40_000) * 2,
                " " * 900 + "x",
                " " * 900,
            ]
        )
    ]
    rows += [(None, passages[0].upper())] * 15 + [
        (1, passages[1]),
        (1, generate_text(99, 200)),
    ]

    encoded_df = chunked_bpe.encode(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), path, chunk_bytes=64
    )
    ids = encode_with_reference(library, [text for _, text in rows])
    expected = zip(rows, ids, library.decode_batch(ids, skip_special_tokens=False))
    assert collect_sorted_rows(chunked_bpe.decode(encoded_df, path)) == sort_rows(
        (*row, *outputs) for row, *outputs in expected
    )


@pytest.mark.parametrize("section_bytes", [2**21, 20_000])
def test_shared_text_is_encoded_once(spark, path, monkeypatch, section_bytes):
    monkeypatch.setattr(chunked_bpe, "SECTION_BYTES", section_bytes)
    encoded_bytes = spark.sparkContext.accumulator(0)
    original_encode = WordBpe.encode

    def spy_encode(model: WordBpe, texts: pa.Array) -> pa.ListArray:
        encoded_bytes.add(len(flat_bytes(texts)))
        return original_encode(model, texts)

    monkeypatch.setattr(WordBpe, "encode", spy_encode)
    rows = [(n, f"{generate_text(n, 10)} {generate_text(0, 5000)}") for n in range(40)]
    assert (
        len(
            collect_sorted_rows(
                chunked_bpe.encode(spark.createDataFrame(rows, DOCUMENT_SCHEMA), path),
                "token_ids",
            )
        )
        == 40
    )
    assert (
        len(rows[0][1])
        < encoded_bytes.value
        < 0.15 * sum(len(text) for _, text in rows)
    )


def test_decode_skips_unknown_ids(spark, path):
    df = spark.createDataFrame(
        [(None,), ([],), ([320, None, -1, 49_408, 49_407],)], "token_ids array<int>"
    )
    decoded_df = chunked_bpe.decode(df, path).select(array_size("token_ids"), "decoded")
    assert collect_sorted_rows(decoded_df) == sort_rows(
        [(None, None), (0, ""), (5, "a</w> <|endoftext|>")]
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from([0, 127, 320, 49_407, 49_408])), max_size=5
    ),
    st.integers(1, 9),
)
def test_decode_is_independent_of_batch_size(model, library, id_lists, batch_size):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(word_bpe, "_DECODED_AT_ONCE", batch_size)
        actual = model.decode(
            pa.array([[1], *id_lists], pa.list_(pa.int32()))[1:]
        ).to_pylist()
    assert actual == [
        None if ids is None else library.decode(ids, skip_special_tokens=False)
        for ids in id_lists
    ]


def test_rejects_added_tokens_that_could_span_sections(path, tmp_path):
    (tmp_path / "spaced.json").write_bytes(
        Path(path).read_bytes().replace(b"endoftext", b"end of text")
    )
    with pytest.raises(ValueError, match="white space"):
        WordBpe(tmp_path / "spaced.json")


def test_rejects_unsupported_tokenizer_pipeline():
    with pytest.raises(ValueError, match="word ends"):
        WordBpe(resolve_tokenizer_path("byte_bpe_50k.json"))
