"""Turn raw documents into token ids for training: filter, deduplicate twice, decontaminate, encode.

Each stage takes the Spark session, the previous stage's output, and the data directory. All but the last preserve
their input columns, regardless of name. Every stage processes texts of any length without truncation, accepts null
and duplicate ids, and returns an empty DataFrame for empty input.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from pagelift.llm import byte_bpe, quality
from pagelift.llm.decontamination import drop_contaminated
from pagelift.llm.queries import BYTE_RANKS, quality_model
from pagelift.llm.simhash import drop_near_duplicates
from pagelift.llm.suffix_dedup import drop_repeats
from pagelift.llm.tables import read_table, repartition_if_small, resolve_tokenizer_path
from pagelift.session import build_session
from pagelift.storage import find_files, has_files, output_folder, writer

_SUCCESS_MARKER_GLOB = "attempt-*/_SUCCESS"


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive, low-quality and toxic documents, using a model trained on the labels in ``sf_dir``.

    Null and empty texts count as too short, and long texts are scored in full. Duplicate rows are kept or dropped
    together. Other columns pass through, and empty input yields empty output.
    """
    return quality.drop_rejected(
        repartition_if_small(docs, "doc_id"), quality_model(spark, sf_dir)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one document with the smallest id per cluster.

    Null and empty texts are duplicates of each other, long texts are compared in full, and duplicate rows collapse to
    one. Null ids sort last. Other columns pass through, and empty input yields empty output.
    """
    return drop_near_duplicates(
        repartition_if_small(docs, "doc_id"), shingle_words=3, max_distance=2
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all 200-byte substrings that occur more than once, and drop documents that end up empty.

    Null and empty texts are left unchanged, long texts are searched in full, and duplicate rows match each other.
    ``n_chars`` is updated to match the text, other columns pass through, and empty input yields empty output.
    """
    return drop_repeats(repartition_if_small(docs, "doc_id"), min_bytes=200)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a benchmark item.

    Null and empty texts count as uncontaminated, and long texts are searched in full. Duplicate rows are kept or
    dropped together. A warning reports how many items are too short to establish contamination. Other columns pass
    through, and empty input yields empty output.
    """
    return drop_contaminated(
        repartition_if_small(docs, "doc_id"), read_table(spark, sf_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its byte-level BPE ``token_ids`` and their count, ``n_tokens``.

    Null and empty texts produce no tokens, long texts are encoded in full, and duplicate rows are each encoded.
    Existing columns with either name are overwritten, other columns pass through, and empty input yields empty output.
    """
    encoded_df = byte_bpe.encode(
        repartition_if_small(docs, "doc_id"), resolve_tokenizer_path(BYTE_RANKS)
    )
    return encoded_df.drop("text").withColumn(
        "n_tokens", size("token_ids").cast("long")
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each stage's output as Parquet.

    Output goes to ``out_dir``, or to a new location in the shared directory. Passing the ``out_dir`` of an interrupted
    run resumes after its last completed stage, so different input requires a different ``out_dir``.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_root = output_folder(spark, out_dir)
    for stage_number, (stage_name, stage_fn) in enumerate(STAGES, start=1):
        stage_dir = f"{output_root}/{stage_number}_{stage_name}"
        if not has_files(spark, stage_dir, _SUCCESS_MARKER_GLOB):
            stage_writer = writer(stage_fn(spark, docs, sf_dir)).option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            )
            stage_writer.parquet(f"{stage_dir}/attempt-{uuid.uuid4().hex}")
        docs = spark.read.parquet(
            find_files(spark, stage_dir, _SUCCESS_MARKER_GLOB)[0].removesuffix(
                "/_SUCCESS"
            )
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "sf_dir",
        metavar="data_dir",
        help="holds the tables documents, labels and benchmark",
    )
    parser.add_argument("out_dir", help="gets a folder for each stage")
    print(
        run(build_session(), **vars(parser.parse_args())).count(), "documents encoded"
    )
