"""Tests for loading the export archive and unnesting records into flat tables. Malformed inputs are synthetic."""

import json
from datetime import datetime

import pytest

from pagelift.plans.archive import load_archive
from pagelift.plans.flat_tables import open_flat_table, unnest_into_tables
from pagelift.sinks.tables import read_published
from pagelift.sources import files
from pagelift.sources.tables import read_table
from tests.support.brute_force import compute_expected_rows
from tests.support.compare import assert_same_rows
from tests.support.tables import Tables, append_rows

NOON = datetime(2026, 1, 1, 12)
LATER = datetime(2026, 1, 2)


def load(spark, data_dir, tmp_path):
    for file in Tables(data_dir).export_files:
        partition_dir = tmp_path / "archive" / file.out_format / f"run_id={file.run_id}"
        partition_dir.mkdir(parents=True)
        (partition_dir / "export").write_bytes(file.content.encode())
    input_dfs = (
        read_table(spark, data_dir, name)
        for name in ("export_files", "export_runs", "landed_records")
    )
    return load_archive(f"{tmp_path}/archive", *input_dfs, tmp_path / "out")


def test_archive_load_matches_brute_force(spark, odd_dir, tmp_path):
    expected = compute_expected_rows("load_export_archive", odd_dir)
    assert expected
    assert_same_rows(load(spark, odd_dir, tmp_path), expected)


@pytest.mark.parametrize("whole_file_bytes", [2**20, 0])
def test_every_archive_line_is_loaded_quarantined_or_skipped(
    spark, tmp_path, monkeypatch, whole_file_bytes
):
    monkeypatch.setattr(files, "WHOLE_FILE_BYTES", whole_file_bytes)
    timestamped_record = '{"id":8,"lastUpdate":"2026-01-01T12:00:00","x":[1]}'
    contents = {
        1: (
            "jsonl",
            f'{{"id":7,"note":"old"}}\n\n[1]\n{{"id":null}}\n{timestamped_record}\n{{"id":9',
            NOON,
        ),
        2: ("csv", 'id,note,note\r\n7,x," a\nb"\r\n8,,\n,1,2\r\n1,2\r\n9,to,rn', LATER),
        3: ("xml", "<id>1</id>", NOON),
        4: ("jsonl", '{"id":1}\n', NOON),
    }
    append_rows(
        tmp_path,
        "export_files",
        [(run_id, "export", *file) for run_id, file in contents.items()],
    )
    append_rows(
        tmp_path,
        "export_runs",
        [(run_id, 5, "jobs", *[None] * 5, NOON) for run_id in (1, 2, 3)],
    )
    append_rows(tmp_path, "landed_records", [(9, 5, "jobs", 0, 0, '{"id":"8"}', NOON)])
    load(spark, tmp_path, tmp_path)

    records_df = read_published(spark, f"{tmp_path}/out/records").where(
        "entity = 'jobs'"
    )
    assert_same_rows(
        records_df.select("run_id", "copies", "only_in_files", "record"),
        [(2, 2, True, '{"id":"7","note":" a\\nb"}'), (1, 2, False, timestamped_record)],
    )
    assert_same_rows(
        read_published(spark, f"{tmp_path}/out/quarantine").select(
            "run_id", "place", "problem", "text"
        ),
        [
            (1, 2, "not_object", "[1]"),
            (1, 3, "no_id", '{"id":null}'),
            (1, 5, "not_object", '{"id":9'),
            (2, 2, "no_id", '{"id":null,"note":"2"}'),
            (2, 3, "bad_row", "1,2"),
            (2, 4, "torn_row", "9,to,rn"),
        ],
    )
    skipped_df = read_published(spark, f"{tmp_path}/out/skipped_files")
    assert_same_rows(
        skipped_df, [(3, "xml", "other_format"), (4, "jsonl", "unknown_run")]
    )


def test_flat_tables_reference_parents_and_overwrite_previous_load(spark, tmp_path):
    def unnest(day: str, *records: str):
        landed_rows = [
            (1, 5, "jobs", 0, pos, record, NOON) for pos, record in enumerate(records)
        ]
        append_rows(tmp_path / day, "landed_records", landed_rows)
        return unnest_into_tables(spark, tmp_path / day, out_dir)

    out_dir = f"{tmp_path}/out"
    deep_cells_df = unnest(
        "monday", '{"id":1,"a":' + '{"a":' * 1500 + "[1e999]" + "}" * 1501
    )
    assert_same_rows(
        deep_cells_df.select("table_path", "cell"),
        [("", "1"), ("/a" * 1501 + "/*", "1e999")],
    )

    record = {
        "id": 1,
        "ID": "",
        "row_path": True,
        "at": {"*/~": 2.0},
        "lines": [{"tags": ["x", "x"]}, None],
        "no": [],
    }
    cells_df = unnest("tuesday", json.dumps(record), "[]", "{}")
    assert_same_rows(
        cells_df, compute_expected_rows("unnest_into_tables", tmp_path / "tuesday")
    )
    catalog_df = (
        read_published(spark, f"{out_dir}/catalog")
        .select("table_path", "parent_table", "row_count")
        .distinct()
    )
    assert_same_rows(
        catalog_df,
        [("", None, 1), ("/lines/*", "", 2), ("/lines/*/tags/*", "/lines/*", 2)],
    )

    root_df = open_flat_table(spark, out_dir, "jobs")
    assert root_df.columns[4:] == ["id__2", "at_2_1_0", "id", "row_path__2"]
    assert_same_rows(root_df, [(5, "1", "", None, "", "2.0", "1", "true")])
    assert_same_rows(
        open_flat_table(spark, out_dir, "jobs", "/lines/*"),
        [(5, "1", f"/lines/{n}", "") for n in (0, 1)],
    )
    expected_tags = [(5, "1", f"/lines/0/tags/{n}", "/lines/0", "x") for n in (0, 1)]
    assert_same_rows(
        open_flat_table(spark, out_dir, "jobs", "/lines/*/tags/*"), expected_tags
    )
    assert_same_rows(
        read_published(spark, f"{out_dir}/quarantine").select("problem"),
        [("not_object",), ("no_id",)],
    )
