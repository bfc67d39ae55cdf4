"""Tests for exporting lines too long for one column value: fragmented JSON lines and CSV headers stored as rows."""

import csv
import io
import json
from itertools import count

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, expr, lit, spark_partition_id

from pagelift import storage
from pagelift.errors import RowCountMismatchError
from pagelift.operators import headers
from pagelift.operators.records import with_keys
from pagelift.sinks import exports, long_lines, tables
from pagelift.sinks.counts import WriteCounter
from pagelift.sinks.exports import ExportFolder
from pagelift.sinks.long_lines import publish_lines
from pagelift.sinks.tables import published_folder
from pagelift.sources import files
from tests.support.compare import read_export_text
from tests.test_export_sink import MIXED_SCHEMA_RECORDS, MIXED_SCHEMA_CSV, read, write


class InjectedFailure(Exception):
    pass


def publish(spark, path, lines: list[list[str]]) -> str:
    rows = [
        (line_no, fragment_no, text)
        for line_no, fragments in enumerate(lines)
        for fragment_no, text in enumerate(fragments)
    ]
    return publish_lines(
        spark.createDataFrame(rows[::-1], "line int, fragment int, text string"),
        ["line"],
        str(path),
    )


def read_published_records(spark, path) -> list:
    *lines, trailing_text = read_export_text(
        published_folder(spark, str(path)).removeprefix("file:")
    ).split("\n")
    assert trailing_text == ""
    return list(map(json.loads, lines))


def inject_failure_at(step: int, patch, *targets) -> None:
    """Patch ``targets`` to raise at the zero-based ``step``, counting one step before and one after each call."""
    step_counter = count()

    def wrap_with_failure(func):
        def wrapper(*args, **kwargs):
            if next(step_counter) == step:
                raise InjectedFailure
            func(*args, **kwargs)
            if next(step_counter) == step:
                raise InjectedFailure

        return wrapper

    for owner, name in targets:
        patch.setattr(owner, name, wrap_with_failure(getattr(owner, name)))


@pytest.mark.parametrize(
    "lines", [[], [["1"], ["[2]"]], [["[", *["1,"] * 40, "2]"], ["3"], ['{"a"', ":4}"]]]
)
def test_fragments_are_concatenated_into_lines(spark, tmp_path, lines):
    publish(spark, tmp_path, lines)
    assert read_published_records(spark, tmp_path) == [
        json.loads("".join(fragments)) for fragments in lines
    ]


def test_publish_is_atomic_at_every_failure_point(spark, tmp_path):
    publish(spark, tmp_path, [['["old"', "]"]])
    snapshots = []
    for step in range(6):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(InjectedFailure):
            inject_failure_at(
                step, patch, (DataFrameWriter, "text"), (tables, "create_marker")
            )
            publish(spark, tmp_path, [['["new"', "]"], ["2"]])
        snapshots.append(read_published_records(spark, tmp_path))
    assert snapshots == [[["old"]]] * 5 + [[["new"], 2]]


def test_missing_fragment_aborts_publish(spark, tmp_path, monkeypatch):
    class FragmentDroppingCounter(WriteCounter):
        def counting(self, rows, is_line):
            return super().counting(rows.where("fragment <> 1"), is_line)

    publish(spark, tmp_path, [["1"]])
    monkeypatch.setattr(long_lines, "WriteCounter", FragmentDroppingCounter)
    with pytest.raises(RowCountMismatchError):
        publish(spark, tmp_path, [["[2", ",3", "]"]])
    assert read_published_records(spark, tmp_path) == [1]


def test_wide_export_replaces_previous_export_only_when_complete(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(headers, "NARROW_BYTES", 3)
    write(spark, tmp_path, {"a.csv": ['{"n":1}']})
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InjectedFailure):
        inject_failure_at(5, patch, (DataFrameWriter, "text"))
        write(spark, tmp_path, {"a.csv": MIXED_SCHEMA_RECORDS})
    assert read(tmp_path) == {"a.csv": "n\r\n1\r\n"}
    write(spark, tmp_path, {"a.csv": MIXED_SCHEMA_RECORDS})
    assert read(tmp_path) == {"a.csv": MIXED_SCHEMA_CSV}
    write(spark, tmp_path, {"a.csv": ['{"n":2}']})
    assert read(tmp_path) == {"a.csv": "n\r\n2\r\n"}


def test_replace_folder_rolls_back_on_failure(spark, tmp_path):
    (tmp_path / "target/part").mkdir(parents=True)
    with pytest.raises(Exception, match="missing"):
        storage.replace_folder(
            spark, *(f"{tmp_path}/{name}" for name in ("missing", "target", "archive"))
        )
    assert (tmp_path / "target/part").exists()


def test_million_column_header_stays_distributed(spark, tmp_path, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    map_expr = "map_from_entries(transform(sequence(0, 24999), n -> struct('k' || (id * 25000 + n), id)))"
    records_df = spark.range(40).selectExpr(
        "1 AS run_id", "id AS seq_no", f"to_json({map_expr}) AS record"
    )
    records_df = storage.stage(
        with_keys(records_df).withColumn("out_format", lit("csv"))
    )

    ordinals_df = headers.with_ordinals(
        headers.collect_key_occurrences(records_df, ["run_id"], ["seq_no"]), ["run_id"]
    )
    ordinals_match = bool_and(expr("key_name = 'k' || ordinal"))
    _, row_counts, matches = zip(
        *ordinals_df.groupBy(spark_partition_id())
        .agg(F.count("*"), ordinals_match)
        .collect()
    )
    assert sum(row_counts) == 10**6 and max(row_counts) <= 10**6 / 2 and all(matches)

    planned_df = spark.sql(
        "SELECT 1 AS run_id, 'csv' AS out_format, 40L AS record_count"
    )
    assert (
        ExportFolder(str(tmp_path), ["run_id"])
        .write(records_df, planned_df)
        .first()
        .column_count
        == 10**6
    )
    assert len(list(tmp_path.glob(f"run_id=1/{exports.HEADER_PARTS}*"))) > 4
    header, *rows, _ = read_export_text(tmp_path / "run_id=1").split("\r\n")
    assert header == ",".join(f"k{i}" for i in range(10**6))
    expected = (
        "," * 25000 * i + f"{i}," * 25000 + "," * 25000 * (39 - i) for i in range(40)
    )
    assert all(
        f"{row}," == expected_row
        for row, expected_row in zip(rows, expected, strict=True)
    )
