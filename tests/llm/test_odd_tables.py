"""Test every operator on an empty table and with input columns that conflict with its intermediate and output columns."""

import pytest
from pyspark.sql.functions import lit

from pagelift.llm import (
    byte_bpe,
    chunked_bpe,
    decontamination,
    quality,
    simhash,
    suffix_dedup,
    vector_codes,
)
from pagelift.llm.chat_format import format_windows
from pagelift.llm.divergence import audit_sources
from pagelift.llm.html_extraction import extract_main_text
from pagelift.llm.queries import BYTE_RANKS, PIECE_MODEL, URL_RULES, WORD_TOKENIZER
from pagelift.llm.tables import resolve_tokenizer_path
from pagelift.llm.token_counts import count_tokens
from pagelift.llm.url_filter import filter_urls
from pagelift.llm.warc_reader import index_records, read_warc
from pagelift.llm.warc_writer import write_warc
from pagelift.operators import joins
from pagelift.storage import output_folder
from tests.llm.support import generate_text, collect_sorted_rows

CONFLICTING_COLUMNS = (
    "HOST path rule verdict n_bytes N_Tokens over_limit token_ids decoded id_key text_key document row page odds bytes"
    " spans start end kept kept_text n_removed n_words base_failed fingerprint leader component_id item contaminated"
    " similarity gram payload digest size section entry tokens window turns n_chars held_out sieve_word a.b c`d"
    " term shard part value rank Code error chunks reused ids"
).split()


def archived(rows):
    folder = output_folder(rows.sparkSession)
    write_warc(rows, folder)
    return index_records(read_warc(rows.sparkSession, folder))


def recoded(rows):
    return byte_bpe.decode(
        byte_bpe.encode(rows, resolve_tokenizer_path(BYTE_RANKS)),
        resolve_tokenizer_path(BYTE_RANKS),
    )


def recoded_in_chunks(rows):
    path = resolve_tokenizer_path(WORD_TOKENIZER)
    return chunked_bpe.decode(
        chunked_bpe.encode(rows.withColumn("text", lit("Go on. " * 99)), path, 4), path
    )


def audited(rows):
    return audit_sources(rows.union(rows.withColumn("source", lit("other")))).where(
        "source = 'other'"
    )


TEXT = generate_text(1, 80)
# Case name -> (operator, output column, expected value, whether other input columns are preserved).
OPERATORS = {
    "urls": (lambda rows: filter_urls(rows, URL_RULES), "rule", "org/", True),
    "counts": (
        lambda rows: count_tokens(rows, resolve_tokenizer_path(PIECE_MODEL)),
        "n_bytes",
        len(TEXT.encode()),
        True,
    ),
    "leaks": (
        lambda rows: decontamination.flag_contaminated(rows, rows),
        "similarity",
        1.0,
        True,
    ),
    "repeats": (suffix_dedup.remove_repeats, "kept_text", TEXT, True),
    "quality": (
        lambda rows: quality.score_documents(rows, quality.train(rows, rows)),
        "kept",
        True,
        True,
    ),
    "chat": (format_windows, "text", f"<|user|>\n{TEXT}</s>\n", False),
    "bpe": (recoded, "decoded", TEXT.encode(), True),
    "simhash": (simhash.near_duplicate_groups, "component_id", 7, False),
    "warc": (archived, "payload_bytes", 8, False),
    "html": (extract_main_text, "n_chars", 5, True),
    "divergence": (audited, "item", "web", False),
    "vectors": (
        lambda rows: vector_codes.encode(rows, vector_codes.train(rows)),
        "code",
        bytes(4),
        True,
    ),
    "chunks": (
        recoded_in_chunks,
        "decoded",
        " ".join(["go</w> on</w> .</w>"] * 99),
        True,
    ),
}


@pytest.fixture(scope="module")
def one_row(spark):
    # Synthetic row containing the columns of every input table.
    id_values = dict.fromkeys(
        ["doc_id", "item_id", "page_id", "conv_id", "turn", "vec_id"], 7
    )
    row = {
        **id_values,
        "text": TEXT,
        "role": "user",
        "url": "http://a.org/",
        "html": "<p>Hello",
    }
    row |= {
        "quality": 1,
        "toxic": 0,
        "lang": "en",
        "source": "web",
        "embedding": [0.5] * 8,
    }
    return (
        spark.createDataFrame([row])
        .coalesce(1)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("own")))
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_clashing_columns(one_row, name):
    operator, column, expected, preserves_columns = OPERATORS[name]
    result_df = operator(one_row)
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )
    [row] = result_df.collect()
    assert row[column] == expected
    assert not preserves_columns or {
        row[col] for col in ("id_key", "document", "start", "odds", "a.b", "c`d")
    } == {"own"}


@pytest.mark.parametrize("name", ["leaks", "warc"])
def test_clashing_columns_above_broadcast_threshold(one_row, monkeypatch, name):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    test_clashing_columns(one_row, name)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(one_row, name):
    operator, column, *_ = OPERATORS[name]
    assert collect_sorted_rows(operator(one_row.limit(0)), column) == []
