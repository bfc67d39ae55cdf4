import csv
import io
import json
import re
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit, udf

from pagelift.errors import RowCountMismatchError
from pagelift.functions.folders import parse_partition_value
from pagelift.sinks import exports
from pagelift.sinks.exports import ExportFolder
from pagelift.sources.files import read_lines
from tests.support.brute_force import terms
from tests.support.compare import read_export_text
from tests.support.odd_tables import EdgeCaseTableGenerator

MIXED_SCHEMA_RECORDS = [
    '{"id":1,"name":"Zoë","note":null}',
    '{"name":" a,\\"b\\" ","id":2,"active":true}',
    '{"id":3,"tags":["x","y"],"addr":{"zip":"001"}}',
    '{"id":4,"ID":5,"a.b":"one\\ntwo"}',
]
MIXED_SCHEMA_CSV = (
    "id,name,note,active,tags,addr,ID,a.b\r\n"
    "1,Zoë,,,,,,\r\n"
    '2," a,""b"" ",,true,,,,\r\n'
    '3,,,,"[""x"",""y""]","{""zip"":""001""}",,\r\n'
    '4,,,,,,5,"one\ntwo"\r\n'
)


def write(spark, path, contents, **options):
    """Write ``contents``, a mapping of file name to records. The file extension determines the format."""
    export_specs = [
        (name, name.rpartition(".")[2], records) for name, records in contents.items()
    ]
    rows = [
        (name, out_format, *line)
        for name, out_format, records in export_specs
        for line in enumerate(records)
    ]
    manifest_df = ExportFolder(str(path), ["name"], **options).write(
        spark.createDataFrame(
            rows[::-1], "name string, out_format string, seq_no bigint, record string"
        ),
        spark.createDataFrame(
            [(*export, len(records)) for *export, records in export_specs],
            "name string, out_format string, record_count bigint",
        ),
    )
    return {row.name: row for row in manifest_df.collect()}


def read(path):
    return {
        partition_dir.name.removeprefix("name="): read_export_text(partition_dir)
        for partition_dir in path.glob("name=*")
    }


def test_writes_exact_bytes(spark, tmp_path):
    contents = {
        "ragged.csv": MIXED_SCHEMA_RECORDS,
        "ragged.jsonl": MIXED_SCHEMA_RECORDS,
        "values.jsonl": ["null", '"text"', '{\r\n"a": 1}'],
        "one column.csv": ['{"n":"x"}', '{"n":null}', '{"n":""}'],
        "no keys.csv": ["{}", "{}"],
        "empty.csv": [],
        "empty.jsonl": [],
    }
    manifest = write(spark, tmp_path, contents)
    assert read(tmp_path) == {
        "ragged.csv": MIXED_SCHEMA_CSV,
        "ragged.jsonl": "\n".join(MIXED_SCHEMA_RECORDS) + "\n",
        "values.jsonl": 'null\n"text"\n{  "a": 1}\n',
        "one column.csv": 'n\r\nx\r\n""\r\n""\r\n',
        "no keys.csv": "",
        "empty.csv": "",
        "empty.jsonl": "",
    }
    counts = [
        (manifest[name].record_count, manifest[name].column_count) for name in contents
    ]
    assert counts == [(4, 8), (4, None), (3, None), (3, 1), (2, 0), (0, 0), (0, None)]


@pytest.mark.parametrize(
    "options, several_parts",
    [({}, True), ({"order": ["seq_no"]}, True), ({"single_file": True}, False)],
)
@pytest.mark.parametrize(
    "earlier", [[], ["a.csv", "b.jsonl"]], ids=["new", "replacing"]
)
def test_part_files_concatenated_in_name_order_match_export(
    spark, tmp_path, monkeypatch, options, several_parts, earlier
):
    monkeypatch.setattr(exports, "PART_LINES", 10)
    for name in earlier:
        (tmp_path / f"name={name}").mkdir()
    generator = EdgeCaseTableGenerator(5)
    records = [generator.record() for _ in range(1500)]
    json_records = [terms.to_compact_json(record) for record in records]
    write(spark, tmp_path, {"a.csv": json_records, "b.jsonl": json_records}, **options)

    header = terms.infer_header(records)
    rows = list(csv.reader(io.StringIO(read(tmp_path)["a.csv"], newline="")))
    assert rows == [
        header,
        *([terms.text(record, key) or "" for key in header] for record in records),
    ]
    assert [
        json.loads(line) for line in read(tmp_path)["b.jsonl"].split("\n")[:-1]
    ] == records
    assert all(
        (len(list(partition_dir.iterdir())) > 1) == several_parts
        for partition_dir in tmp_path.glob("name=*")
    )


@pytest.mark.parametrize("out_format", ["jsonl", "csv"])
@pytest.mark.parametrize("options", [{}, {"order": ["seq_no"]}, {"single_file": True}])
def test_preserves_order_with_constant_partition_column(
    spark, tmp_path, options, out_format
):
    """Catalyst removes constant sort keys; the writer must not then replace that sort with its own."""
    count = 120_000
    destination_exprs = ["'all' AS name", f"'{out_format}' AS out_format"]
    unsorted_df = spark.range(count).selectExpr(
        f"id * 7919 % {count} AS seq_no", *destination_exprs
    )
    ExportFolder(str(tmp_path), ["name"], **options).write(
        unsorted_df.selectExpr("*", "to_json(struct(seq_no)) AS record"),
        spark.range(1).selectExpr(*destination_exprs, f"{count} AS record_count"),
    )
    seq_nos = re.findall(r"\d+", read(tmp_path)["all"])
    assert len(seq_nos) == count and all(
        int(seq_no) == index for index, seq_no in enumerate(seq_nos)
    )


def test_overwrites_only_written_exports_and_none_on_failure(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(exports, "PART_LINES", 1)
    write(
        spark,
        tmp_path,
        {
            "shrinks.jsonl": MIXED_SCHEMA_RECORDS * 9,
            "empties.csv": MIXED_SCHEMA_RECORDS,
            "stays.csv": MIXED_SCHEMA_RECORDS,
        },
    )
    write(spark, tmp_path, {"shrinks.jsonl": ["1"], "empties.csv": []})
    with pytest.raises(Exception, match="JSON object"):
        write(spark, tmp_path, {"shrinks.jsonl": ["2"], "stays.csv": ['{"a":1}', "7"]})
    assert read(tmp_path) == {
        "shrinks.jsonl": "1\n",
        "empties.csv": "",
        "stays.csv": MIXED_SCHEMA_CSV,
    }


@pytest.mark.parametrize(
    "name, damage, message",
    [
        (
            "a.jsonl",
            lambda df: df.where("seq_no IS DISTINCT FROM 2"),
            "4 lines were written, but 5 were due",
        ),
        (
            "a.csv",
            lambda df: df.where("seq_no IS DISTINCT FROM 2"),
            "4 lines were written, but 5 were due",
        ),
        (
            "a.jsonl",
            lambda df: df.union(df.where("seq_no = 2")),
            "6 lines were written",
        ),
        ("a.jsonl", lambda df: df.limit(0), "0 lines were written"),
        (
            "a.jsonl",
            lambda df: df.withColumn("name", lit("a.jsonl")),
            "not to the exports",
        ),
    ],
)
def test_write_fails_on_missing_duplicate_or_misrouted_rows(
    spark, tmp_path, monkeypatch, name, damage, message
):
    original_share = ExportFolder._share
    monkeypatch.setattr(
        ExportFolder,
        "_share",
        lambda self, df, *args: original_share(self, damage(df), *args),
    )
    with pytest.raises(RowCountMismatchError, match=message):
        write(spark, tmp_path, {name: MIXED_SCHEMA_RECORDS, "b.jsonl": ["1"]})


@pytest.mark.parametrize(
    "damage",
    [
        lambda df: df.where("NOT (name = 'a.csv' AND seq_no <=> 2)"),
        lambda df: df.where("NOT (length(name) > 300 AND seq_no <=> 0)"),
        lambda df: df.where("name <> 'new.jsonl'"),
        lambda df: df.union(df.where("seq_no = 2")),
        lambda df: df.limit(0),
    ],
)
def test_row_count_mismatch_preserves_existing_exports(
    spark, tmp_path, monkeypatch, damage
):
    long_name = "x" * 300 + ".jsonl"
    initial_manifest = write(
        spark,
        tmp_path,
        {"a.csv": ['{"n":1}'], long_name: ["1"], "empties.jsonl": ["1"]},
    )
    original_share = ExportFolder._share
    monkeypatch.setattr(
        ExportFolder,
        "_share",
        lambda self, df, *args: original_share(self, damage(df), *args),
    )
    with pytest.raises(RowCountMismatchError):
        write(
            spark,
            tmp_path,
            {
                "a.csv": MIXED_SCHEMA_RECORDS,
                long_name: ["2", "3"],
                "empties.jsonl": [],
                "new.jsonl": ["2"],
            },
        )
    actual = {
        name: read_export_text(row.path) for name, row in initial_manifest.items()
    }
    assert actual == {"a.csv": "n\r\n1\r\n", long_name: "1\n", "empties.jsonl": "1\n"}


def test_retried_write_task_is_counted_once(spark, tmp_path, monkeypatch):
    def fail_once(line):
        assert TaskContext.get().attemptNumber() > 0
        return line

    def make_flaky_writer(self, df, line, *args):
        return original_writer(self, df, udf(fail_once)(line), *args)

    original_writer = ExportFolder._writer
    monkeypatch.setattr(ExportFolder, "_writer", make_flaky_writer)
    assert (
        write(spark, tmp_path, {"a.jsonl": MIXED_SCHEMA_RECORDS})[
            "a.jsonl"
        ].record_count
        == 4
    )
    assert read(tmp_path) == {"a.jsonl": "\n".join(MIXED_SCHEMA_RECORDS) + "\n"}


def test_new_exports_are_written_without_overwrite_mode(spark, tmp_path, monkeypatch):
    def record_write_mode(self, df, line, replacing, parts):
        modes.append((replacing, sorted({row.name for row in df.collect()})))
        return original_writer(self, df, line, replacing, parts)

    modes, original_writer = [], ExportFolder._writer
    monkeypatch.setattr(ExportFolder, "_writer", record_write_mode)
    write(spark, tmp_path, {"a.jsonl": ["1"], "b.jsonl": ["1"]})
    write(spark, tmp_path, {"b.jsonl": ["2"], "c.jsonl": ["2"]})
    assert sorted(modes) == [
        (False, ["a.jsonl", "b.jsonl"]),
        (False, ["c.jsonl"]),
        (True, ["b.jsonl"]),
    ]
    assert read(tmp_path) == {"a.jsonl": "1\n", "b.jsonl": "2\n", "c.jsonl": "2\n"}


def test_parses_record_keys_only_for_csv_exports(spark, tmp_path, monkeypatch):
    checkpoints = []
    original_checkpoint = exports.checkpoint
    monkeypatch.setattr(
        exports,
        "checkpoint",
        lambda df: checkpoints.append(original_checkpoint(df)) or checkpoints[-1],
    )
    write(spark, tmp_path, {"a.csv": ['{"n":1}'], "b.jsonl": ['{"n":2}']})
    assert dict(checkpoints[0].select("name", "keys").collect()) == {
        "a.csv": ["n"],
        "b.jsonl": None,
    }
    assert read(tmp_path) == {"a.csv": "n\r\n1\r\n", "b.jsonl": '{"n":2}\n'}


def test_empty_export_task_count_is_independent_of_other_export_sizes(
    spark, tmp_path, monkeypatch
):
    def record_task_count(self):
        task_counts.append(self.rows.rdd.getNumPartitions())
        original_write_empty(self)

    task_counts = []
    original_write_empty = exports.PartWriter.write_empty
    monkeypatch.setattr(exports.PartWriter, "write_empty", record_task_count)
    monkeypatch.setattr(exports, "PART_LINES", 1)
    monkeypatch.setattr(exports, "task_count", lambda _, requested: max(requested, 1))
    write(spark, tmp_path, {"a.jsonl": ["1"] * 4, "b.jsonl": []})
    assert task_counts == [1]
    assert read(tmp_path) == {"a.jsonl": "1\n" * 4, "b.jsonl": ""}


def test_overwrites_externally_written_exports(spark, tmp_path):
    (tmp_path / "name=b.jsonl").mkdir()
    (tmp_path / "name=b.jsonl/older").write_text("0\n")
    write(spark, tmp_path, {"a.jsonl": ["1"]})
    write(spark, tmp_path, {"b.jsonl": ["2"]})
    assert read(tmp_path) == {"a.jsonl": "1\n", "b.jsonl": "2\n"}


def test_export_names_round_trip_through_unique_partition_paths(spark, tmp_path):
    stems = [
        "../../up",
        "/root",
        "a%2Fb",
        "a~2Fb",
        "a/b",
        "a+b *",
        "città",
        "\n",
        "x" * 194,
        "x" * 194 + ".jsonl",
    ]
    names = [f"{stem}.jsonl" for stem in [*stems, "é" * 300 + "1", "é" * 300 + "2"]]
    contents = {
        name: [str(index)] for index, name in enumerate([*names, "y" * 9000 + ".jsonl"])
    }
    out_dir = tmp_path / "name=deep" / "out"
    write(spark, out_dir, dict.fromkeys(contents, ["-1"]))
    paths = {name: row.path for name, row in write(spark, out_dir, contents).items()}

    assert paths["città.jsonl"] == f"{out_dir}/name=citt~C3~A0.jsonl"
    assert all(out_dir in Path(path).resolve().parents for path in paths.values())
    assert {
        name: read_export_text(path).split() for name, path in paths.items()
    } == contents
    assert (
        list(
            spark.range(1)
            .select(
                *(parse_partition_value("name", lit(paths[name])) for name in names)
            )
            .first()
        )
        == names
    )
    lines_by_name = {
        row.name: [row.line]
        for row in read_lines(spark, out_dir, "name string").collect()
    }
    assert all(lines_by_name[name] == contents[name] for name in names)
