"""Tests for job output directories and rerun behaviour."""

import json
from datetime import datetime
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from pagelift.errors import ApiError
from pagelift.plans import pages, records, relations, run_exports, sync
from pagelift.sinks.tables import published_folder, read_published
from tests.support.brute_force import compute_expected_rows, terms
from tests.support.brute_force.records import BUNDLED_ENTITIES, build_contact_bundles
from tests.support.compare import assert_same_rows, read_export_text, collect_rows
from tests.support.tables import Tables, append_rows

NOON = datetime(2026, 1, 1, 12)


def test_destination_keeps_content_and_format_of_latest_successful_run(spark, tmp_path):
    def add_run(run_id, out_format, status):
        append_rows(
            tmp_path,
            "export_runs",
            [(run_id, 1, "jobs", 5, None, out_format, "latest", None, NOON)],
        )
        append_rows(
            tmp_path,
            "api_pages",
            [
                (
                    run_id,
                    1,
                    "jobs",
                    0,
                    0,
                    5,
                    "url",
                    status,
                    True,
                    f'[{{"id":{run_id}}}]',
                    1,
                    NOON,
                    NOON,
                )
            ],
        )

    def export_and_read():
        run_exports.export_replace_previous(spark, tmp_path, tmp_path / "out")
        return read_export_text(tmp_path / "out/exports/name=latest/account_id=1")

    add_run(1, "jsonl", 200)
    assert export_and_read() == '{"id":1}\n'
    add_run(2, "csv", 200)
    add_run(3, "jsonl", 500)
    assert export_and_read() == "id\r\n2\r\n"


def test_requested_runs_skip_partitioned_write_on_mounted_storage(spark, tmp_path):
    runs = {
        1: ("jsonl", '[{"a":1},2]'),
        2: ("csv", '[{"a":1},{"b":"é"}]'),
        3: ("csv", "[{}]"),
        4: ("csv", "[7]"),
    }
    append_rows(
        tmp_path,
        "export_runs",
        [
            (run_id, 1, "jobs", 9, None, run[0], None, None, NOON)
            for run_id, run in runs.items()
        ],
    )
    page_rows = [
        (run_id, 1, "jobs", 0, 0, 9, "url", 200, True, run[1], 1, NOON, NOON)
        for run_id, run in runs.items()
    ]
    append_rows(tmp_path, "api_pages", page_rows)
    with mock.patch.object(DataFrameWriter, "text") as mock_text, mock.patch.object(
        DataFrameWriter, "csv"
    ) as mock_csv:
        mock_text.side_effect = mock_csv.side_effect = AssertionError(
            "This writer starts three processes for each export"
        )
        report_df = run_exports.export_requested_runs(spark, tmp_path, tmp_path / "out")
    assert_same_rows(
        report_df.select("run_id", "record_count"), [(1, 2), (2, 2), (3, 1), (4, None)]
    )
    written = {
        folder.name: read_export_text(folder)
        for folder in tmp_path.glob("out/exports/name=*/run_id=*")
    }
    assert written == {
        "run_id=1": '{"a":1}\n2\n',
        "run_id=2": "a,b\r\n1,\r\n,é\r\n",
        "run_id=3": "",
    }


def test_failed_run_raises_api_error_with_page_details(spark, odd_dir):
    run_id, _, _, *details, _ = next(
        row
        for row in compute_expected_rows("failed_page_check", odd_dir)
        if row[2] == "http"
    )
    with pytest.raises(ApiError, match=f"status {details[0]}") as exc_info:
        pages.abort_if_failed(spark, odd_dir, run_id)
    assert [
        exc_info.value.status,
        exc_info.value.url,
        exc_info.value.body_start,
    ] == details


def test_every_landed_row_is_exported_or_quarantined(spark, odd_dir, tmp_path):
    records.records_to_jsonl(spark, odd_dir, tmp_path, single_file=True)
    rows = sorted(
        Tables(odd_dir).landed_records,
        key=lambda row: (row.run_id, row.page_no, row.pos),
    )
    jobs = [
        value
        for row in rows
        if row.entity == "jobs"
        and (value := terms.parse_json(row.record)) is not terms.INVALID_JSON
    ]
    assert [
        json.loads(line)
        for line in read_export_text(tmp_path / "exports/name=jobs.jsonl").split("\n")[
            :-1
        ]
    ] == jobs
    exported_count = sum(
        row.record_count
        for row in read_published(spark, f"{tmp_path}/report").collect()
    )
    assert exported_count + read_published(
        spark, f"{tmp_path}/set_aside"
    ).count() == len(rows)


def test_rows_without_an_id_are_quarantined(spark, odd_dir, tmp_path):
    sync.current_records(spark, odd_dir, tmp_path)
    parsed_by_row = {
        row: terms.parse_json(row.record) for row in Tables(odd_dir).landed_records
    }
    expected = [
        (
            row.run_id,
            row.page_no,
            row.pos,
            "no_id" if isinstance(value, dict) else "not_object",
            row.record,
        )
        for row, value in parsed_by_row.items()
        if not terms.record_id(value)
    ]
    assert_same_rows(
        read_published(spark, f"{tmp_path}/quarantine").select(
            "run_id", "page_no", "pos", "problem", "record"
        ),
        expected,
    )


def test_upsert_is_idempotent(spark, odd_dir, tmp_path):
    merged_rows = [
        (*row[:3], row[-1])
        for row in collect_rows(sync.upsert_into_target(spark, odd_dir))
    ]
    append_rows(tmp_path, "landed_records", Tables(odd_dir).landed_records)
    append_rows(tmp_path, "target_records", [(*row, NOON) for row in merged_rows])
    rerun_rows = collect_rows(sync.upsert_into_target(spark, tmp_path))
    assert_same_rows([(*row[:3], row[-1]) for row in rerun_rows], merged_rows)
    assert {row[3] for row in rerun_rows} == {"unchanged", "kept_newer", "target_only"}


def test_soft_delete_preserves_all_target_rows(spark, odd_dir, tmp_path):
    sync.propagate_deletions(spark, odd_dir, tmp_path)
    target_rows = Tables(odd_dir).target_records
    assert_same_rows(
        read_published(spark, f"{tmp_path}/target").select(*target_rows[0]._fields),
        target_rows,
    )


def test_parent_invoices_keep_all_fields_except_lines(spark, odd_dir, tmp_path):
    relations.invoice_lines_table(spark, odd_dir, tmp_path)
    expected = [
        (
            row.account_id,
            row.record_id,
            terms.to_compact_json(
                {key: value for key, value in row.value.items() if key != "lines"}
            ),
        )
        for row in terms.get_latest_records(Tables(odd_dir), "invoices").values()
    ]
    assert_same_rows(read_published(spark, f"{tmp_path}/invoices"), expected)


@pytest.mark.parametrize("fragment_bytes", [relations.FRAGMENT_BYTES, 500])
def test_contact_bundle_is_one_line_with_all_related_records(
    spark, odd_dir, tmp_path, monkeypatch, fragment_bytes
):
    monkeypatch.setattr(relations, "FRAGMENT_BYTES", fragment_bytes)
    relations.contact_bundles(spark, odd_dir, tmp_path)
    folder = published_folder(spark, f"{tmp_path}/contact_bundles.jsonl").removeprefix(
        "file:"
    )
    bundles = [json.loads(line) for line in read_export_text(folder).split("\n")[:-1]]
    expected = build_contact_bundles(Tables(odd_dir))

    bundled_records = [(bundle, "contacts", bundle["contact"]) for bundle in bundles]
    bundled_records += [
        (bundle, entity, record)
        for bundle in bundles
        for entity in BUNDLED_ENTITIES
        for record in bundle[entity]
    ]
    assert_same_rows(
        [
            (bundle["account_id"], bundle["contact_id"], entity, json.dumps(record))
            for bundle, entity, record in bundled_records
        ],
        [
            (*contact_key, row.entity, json.dumps(row.value))
            for contact_key, rows in expected.items()
            for row in rows
        ],
    )
    assert [
        (bundle["account_id"], bundle["contact_id"]) for bundle in bundles
    ] == sorted(expected)

    candidates = [
        row
        for row in terms.get_latest_records(Tables(odd_dir)).values()
        if row.entity in ("contacts", *BUNDLED_ENTITIES)
    ]
    assert read_published(spark, f"{tmp_path}/unowned").count() == len(
        candidates
    ) - len(bundled_records)
