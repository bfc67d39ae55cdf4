"""Tests for reading exports from directories. The truncated and malformed files are synthetic."""

import gzip
import random
from itertools import product

import pytest
from pyspark.sql.functions import col, transform

from pagelift.functions.csv_text import split_cells, split_rows
from pagelift.sources import files
from tests.support.brute_force import files as brute_force
from tests.support.compare import assert_same_rows, collect_rows


@pytest.fixture(params=["whole", "in splits", "mixed"])
def either_way(request, monkeypatch, set_conf):
    if request.param != "whole":
        monkeypatch.setattr(
            files, "WHOLE_FILE_BYTES", 1000 if request.param == "mixed" else 0
        )
        set_conf("spark.sql.files.maxPartitionBytes", "700")
        set_conf("spark.sql.files.openCostInBytes", "0")


def write_files(base_dir, contents):
    for file_index, content in contents.items():
        (base_dir / str(file_index)).mkdir(parents=True)
        (base_dir / str(file_index) / "same name.txt").write_bytes(content.encode())
    return str(base_dir)


def collect_with_file_index(df):
    return [
        (int(file_path.split("/")[-2]), *rest) for file_path, *rest in collect_rows(df)
    ]


def test_line_numbering_is_independent_of_part_file_size(spark, tmp_path, either_way):
    parts = {
        (1, "a"): ["x" * 2000, "y"],
        (1, "b"): ["z"],
        (2, "a"): ["u"],
        (2, "b"): ["v"],
    }
    for (run_id, name), lines in parts.items():
        (tmp_path / f"run_id={run_id}").mkdir(exist_ok=True)
        (tmp_path / f"run_id={run_id}" / name).write_text("\n".join(lines) + "\n")
    expected = [(1, 0, "x" * 2000), (1, 1, "y"), (1, 2, "z"), (2, 0, "u"), (2, 1, "v")]
    assert_same_rows(files.read_lines(spark, tmp_path, "run_id bigint"), expected)


def test_csv_splitting_matches_brute_force_for_all_short_inputs(spark):
    texts = [
        "".join(chars)
        for length in range(7)
        for chars in product('a,"\r\n', repeat=length)
    ]
    cells = transform(split_rows(col("text")), lambda row: split_cells(row))
    actual_df = spark.createDataFrame(
        [(text,) for text in texts], "text string"
    ).select("text", cells)
    assert dict(collect_rows(actual_df)) == {
        text: brute_force.parse_csv_rows(text) for text in texts
    }


def test_missing_or_empty_directory_returns_no_rows(spark, tmp_path):
    assert files.read_lines(spark, tmp_path / "absent", "run_id bigint").isEmpty()
    assert files.read_csv_texts(spark, tmp_path).isEmpty()
