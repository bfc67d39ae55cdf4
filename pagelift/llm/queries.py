"""Queries that run each operator on its full input table, reducing large outputs to digests comparable across runs."""

from collections.abc import Callable
from hashlib import sha256
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, lower, struct

from pagelift.llm import byte_bpe, chunked_bpe, quality, vector_codes
from pagelift.llm.chat_format import digest_conversations, format_windows, format_turn
from pagelift.llm.decontamination import flag_contaminated
from pagelift.llm.divergence import audit_sources
from pagelift.llm.html_extraction import extract_main_text
from pagelift.llm.simhash import near_duplicate_groups
from pagelift.llm.suffix_dedup import remove_repeats
from pagelift.llm.tables import read_table, repartition_if_small, resolve_tokenizer_path
from pagelift.llm.token_counts import count_tokens
from pagelift.llm.token_estimate import estimate_tokens
from pagelift.llm.url_filter import UrlRule, filter_urls
from pagelift.llm.warc_reader import index_records, read_warc
from pagelift.llm.warc_writer import write_warc
from pagelift.operators.joins import attach
from pagelift.storage import output_folder, stage

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, with the matching :data:`URL_RULES` or fallback rule."""
    classified_pages = filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return classified_pages.select(
        "page_id", "host", "path", "rule", "verdict", "fallback_rule"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and SentencePiece tokens, and flag those that exceed a 4,096-token context."""
    return count_tokens(
        _read_texts(spark, data_dir), resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    ).drop("text")


def benchmark_leaks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag documents that contain a copy of a benchmark item, and report each document's most similar item.

    Items that are too short to establish contamination are written to ``skipped_items``.
    """
    benchmark = read_table(spark, data_dir, "benchmark")
    skipped = f"{output_folder(spark, out_dir)}/skipped_items"
    return flag_contaminated(
        _read_texts(spark, data_dir), benchmark, skipped_path=skipped
    ).drop("text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by repeated 200-byte substrings, with a digest of the remainder."""
    return remove_repeats(_read_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, classifier probabilities and filter decision."""
    return quality.score_documents(
        _read_texts(spark, data_dir), quality_model(spark, data_dir)
    ).drop("text")


def chat_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute :func:`chat_digests` for all conversations."""
    return chat_digests(read_table(spark, data_dir, "conversations"), tokenizer_dir)


def chat_digests(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Compute digests of each conversation's turns and of the text included in the training loss.

    Both are read back from the conversation's windows of 1,024 SentencePiece tokens.
    """
    token_estimate = estimate_tokens(
        format_turn(), resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    return digest_conversations(format_windows(turns, tokens=token_estimate))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token IDs and decoded bytes."""
    return _digest_round_trips(
        byte_bpe.round_trip(
            _read_texts(spark, data_dir),
            resolve_tokenizer_path(BYTE_RANKS, tokenizer_dir),
        )
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return near_duplicate_groups(_read_texts(spark, data_dir))


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives in ``out_dir``, read them back and return each page's record metadata."""
    archive_dir = f"{output_folder(spark, out_dir)}/archives"
    write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    index = index_records(read_warc(spark, archive_dir))
    return index.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each page."""
    pages = repartition_if_small(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html"), "page_id"
    )
    return extract_main_text(pages).drop("html")


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from other sources in its language and its 200 most overrepresented terms."""
    return audit_sources(
        repartition_if_small(read_table(spark, data_dir, "documents"), "doc_id")
    )


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's four-byte code and quantization error, its label's total error and a codebook digest."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    codebooks = vector_codes.train(vectors)
    # Wrap the label in a struct to make the join null-safe.
    encoded = stage(
        vector_codes.encode(vectors, codebooks)
        .drop("embedding")
        .withColumn("label", struct("label"))
    )
    label_errors = encoded.groupBy("label").agg(F.sum("error").alias("label_error"))
    return attach(encoded, label_errors, ["label"]).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(sha256(codebooks.spelt().encode()).hexdigest()).alias("codebooks_sha256"),
    )


def word_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's BPE tokens (using end-of-word markers), with digests of the token IDs and decoded text."""
    return _digest_round_trips(
        chunked_bpe.round_trip(
            _read_texts(spark, data_dir),
            resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        )
    )


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train a quality model on the labelled documents in ``data_dir``."""
    return quality.train(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def duckdb_sql(query: Callable) -> str:
    """Load the DuckDB SQL that produces the same rows as ``query`` from the input tables. Not every query has one."""
    return (files(__package__) / "sql" / f"{query.__name__}.sql").read_text(
        encoding="utf-8"
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id"
    )


def _digest_round_trips(round_trips: DataFrame) -> DataFrame:
    return round_trips.selectExpr(
        "doc_id",
        "length(packed_ids) DIV 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
