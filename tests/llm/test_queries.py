"""Validate queries on the sample tables against SQL, reference tokenizers and brute-force implementations."""

import html
import re
import struct
from collections import Counter
from hashlib import sha256

import duckdb
import pytest
import sentencepiece
from tokenizers import Tokenizer

from pagelift.llm import queries
from pagelift.llm.byte_bpe import read_tokens
from pagelift.llm.tables import SCHEMAS, resolve_tokenizer_path
from tests.llm import brute_force
from tests.llm.support import sort_rows, collect_sorted_rows
from tests.llm.test_tokenizers import build_reference_encoding


@pytest.fixture(scope="module")
def data_dir(test_data):
    return str(test_data / "sf0.01")


@pytest.fixture(scope="module")
def select(data_dir):
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return lambda statement: connection.sql(statement).fetchall()


@pytest.fixture(scope="module")
def texts(select):
    return dict(select("SELECT doc_id, coalesce(text, '') FROM documents"))


@pytest.mark.parametrize(
    "query", [queries.url_verdicts, queries.warc_round_trip, queries.source_divergence]
)
def test_query_matches_duckdb(spark, data_dir, select, query):
    assert collect_sorted_rows(query(spark, data_dir)) == sort_rows(
        select(queries.duckdb_sql(query))
    )


def test_token_counts(spark, data_dir, texts):
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.PIECE_MODEL)
    )
    counts = (
        (doc_id, len(text.encode()), len(tokenizer.encode(text)))
        for doc_id, text in texts.items()
    )
    assert collect_sorted_rows(queries.token_counts(spark, data_dir)) == sort_rows(
        (*row, row[2] > 4096) for row in counts
    )


def test_bpe_round_trip(spark, data_dir, texts):
    tokenizer = build_reference_encoding(
        read_tokens(resolve_tokenizer_path(queries.BYTE_RANKS))
    )
    expected = []
    for doc_id, text in texts.items():
        ids = tokenizer.encode_ordinary(text)
        digests = (
            sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_rows(queries.bpe_round_trip(spark, data_dir)) == sort_rows(
        expected
    )


def test_word_bpe_round_trip(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER))
    expected = []
    for doc_id, encoding in zip(
        texts, tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    ):
        packed = struct.pack(f"<{len(encoding)}I", *encoding.ids)
        decoded = tokenizer.decode(encoding.ids, False).encode()
        expected.append(
            (
                doc_id,
                len(encoding),
                sha256(packed).hexdigest(),
                sha256(decoded).hexdigest(),
            )
        )
    assert collect_sorted_rows(
        queries.word_bpe_round_trip(spark, data_dir)
    ) == sort_rows(expected)


def test_compressed_vectors(spark, data_dir, select):
    ids, vectors, labels = zip(
        *select("SELECT vec_id, embedding, label FROM embeddings ORDER BY vec_id")
    )
    codes, errors, codebooks = brute_force.product_quantize(vectors, kind=int)
    error_by_label = Counter()
    for label, error in zip(labels, errors):
        error_by_label[label] += error
    serialized = ",".join(
        str(component)
        for codebook in codebooks
        for centroid in codebook
        for component in centroid
    )
    assert collect_sorted_rows(
        queries.compressed_vectors(spark, data_dir)
    ) == sort_rows(
        (
            vec_id,
            code.hex(),
            error,
            error_by_label[label],
            sha256(serialized.encode()).hexdigest(),
        )
        for vec_id, code, error, label in zip(ids, codes, errors, labels)
    )


def test_label_error_treats_null_labels_as_one_group(spark, tmp_path):
    columns = (
        "id AS vec_id",
        "array_repeat(float(sin(id)), 4) AS embedding",
        "nullif(int(id % 3), 0) AS label",
    )
    spark.range(600).selectExpr(*columns).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    rows = (
        queries.compressed_vectors(spark, str(tmp_path))
        .where("vec_id % 3 = 0")
        .collect()
    )
    assert len(rows) == 200 and {row.label_error for row in rows} == {
        sum(row.error for row in rows)
    } != {0}


def test_repeated_passages(spark, data_dir, texts):
    results = zip(
        texts.items(), brute_force.remove_duplicate_spans(list(texts.values()), 200)
    )
    assert collect_sorted_rows(queries.repeated_passages(spark, data_dir)) == sort_rows(
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(remaining),
            len(spans),
            sha256(remaining).hexdigest(),
        )
        for (doc_id, text), (spans, remaining) in results
    )


def test_quality_counts(spark, data_dir, texts):
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    expected = (
        (doc_id, *brute_force.text_counts(text)) for doc_id, text in texts.items()
    )
    assert collect_sorted_rows(
        queries.quality_verdicts(spark, data_dir), *columns
    ) == sort_rows(expected)


def test_simhash_groups(spark, data_dir, texts):
    hashes = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a in hashes
        for b in hashes
        if a < b and (hashes[a] ^ hashes[b]).bit_count() <= 2
    ]
    components = brute_force.groups(hashes, edges)
    expected = (
        (doc_id, f"{hashes[doc_id]:016x}", components[doc_id]) for doc_id in texts
    )
    assert collect_sorted_rows(queries.simhash_groups(spark, data_dir)) == sort_rows(
        expected
    )


def test_benchmark_leaks_are_bounded_by_13gram_and_5gram_overlap(
    spark, data_dir, select, texts
):
    def extract_ngrams(text: str, n: int) -> set[tuple]:
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*(words[offset:] for offset in range(n))))

    def find_overlapping_docs(n: int) -> set[int]:
        benchmark_ngrams = set().union(
            *(
                extract_ngrams(text or "", n)
                for (text,) in select("SELECT text FROM benchmark")
            )
        )
        return {
            doc_id
            for doc_id, text in texts.items()
            if extract_ngrams(text, n) & benchmark_ngrams
        }

    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_leaks(spark, data_dir)
        .where("contaminated")
        .collect()
    }
    assert set() < find_overlapping_docs(13) <= flagged_ids <= find_overlapping_docs(5)


def test_main_texts(spark, data_dir, select):
    def extract_article(page: str) -> str:
        markup = re.sub(
            "</?b>", "", page.partition("<article>")[2].partition("</article>")[0]
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", markup)
        )
        return "\n".join(filter(None, blocks))

    expected = [
        (page_id, url, extract_article(page or ""))
        for page_id, url, page in select("SELECT * FROM pages")
    ]
    assert collect_sorted_rows(queries.main_texts(spark, data_dir)) == sort_rows(
        (*row, len(row[2])) for row in expected
    )
