"""Tests for the output written by the export delivery, warehouse load, rekeying and contact merge jobs."""

import csv
import hashlib
import io
import json
from datetime import datetime
from pathlib import Path

from pagelift.operators.ordering import with_positions
from pagelift.plans.identities import merge_confirmed_contacts, rekey_for_destination
from pagelift.plans.run_exports import deliver_export_files
from pagelift.plans.warehouse import load_warehouse_tables, open_warehouse
from pagelift.sinks import exports
from pagelift.sinks.tables import read_published
from tests.support.brute_force import compute_expected_rows, handover, terms
from tests.support.compare import assert_same_rows, read_export_text, collect_rows
from tests.support.tables import Tables, append_rows

NOON = datetime(2026, 1, 1, 12)


def land(data_dir: Path, **records_by_entity: list) -> Path:
    json_records = [
        (entity, json.dumps(record))
        for entity, records in records_by_entity.items()
        for record in records
    ]
    append_rows(
        data_dir,
        "landed_records",
        [
            (run_id, 1, entity, 0, 0, text, NOON)
            for run_id, (entity, text) in enumerate(json_records)
        ],
    )
    return data_dir


def test_delivered_files_match_expected_records_and_manifest(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(exports, "PART_LINES", 1)
    manifest = collect_rows(deliver_export_files(spark, odd_dir, tmp_path))
    assert_same_rows(
        [row[:5] for row in manifest],
        compute_expected_rows("deliver_export_files", odd_dir),
    )

    delivered = {row[0]: row[5:] for row in manifest if row[3] == "delivered"}
    written_paths = {
        str(path) for path in tmp_path.glob("[0-9]*/**/*") if path.is_file()
    }
    assert written_paths == {
        row.real_path for row in read_published(spark, f"{tmp_path}/report").collect()
    }
    assert (
        written_paths == {f"{tmp_path}/{path}" for path in delivered} and written_paths
    )
    runs = handover.get_latest_successful_runs(Tables(odd_dir))
    for path, size_and_checksum in delivered.items():
        (run, records), content = runs[path], (tmp_path / path).read_bytes()
        assert size_and_checksum == (len(content), hashlib.sha256(content).hexdigest())
        if run.out_format == "csv":
            header = terms.infer_header(records)
            expected_rows = (
                [
                    header,
                    *(
                        [terms.text(record, key) or "" for key in header]
                        for record in records
                    ),
                ]
                if header
                else []
            )
            assert (
                list(csv.reader(io.StringIO(content.decode(), newline="")))
                == expected_rows
            )
        else:
            assert list(map(json.loads, content.split(b"\n")[:-1])) == records


def test_redelivery_overwrites_files_without_deleting_others(spark, tmp_path):
    def deliver(day, body, *paths):
        runs = [
            (run_id, 1, "jobs", None, None, None, path, None, NOON)
            for run_id, path in enumerate(paths)
        ]
        pages = [
            (run_id, 1, "jobs", 0, 0, 100, "url", 200, True, body, 1, NOON, NOON)
            for run_id in range(len(paths))
        ]
        append_rows(tmp_path / day, "export_runs", runs)
        append_rows(tmp_path / day, "api_pages", pages)
        return [
            row.outcome
            for row in deliver_export_files(spark, tmp_path / day, out_dir)
            .orderBy("run_id")
            .collect()
        ]

    out_dir, special_char_name = tmp_path / "hand over", "_città %41 [a]=*:?#\\.gz"
    outcomes = deliver(
        "monday", "[1, 2]", special_char_name, "a/b", "c", "a", "c/../d", "/e", "f\0"
    )
    assert outcomes == ["delivered"] * 3 + ["is_folder"] + ["bad_path"] * 3
    assert (
        deliver("tuesday", "[3]", special_char_name, "a", "c/d", "long/" * 900 + "end")
        == ["delivered"] + ["blocked"] * 3
    )
    assert [
        (out_dir / "1" / path).read_text() for path in (special_char_name, "a/b", "c")
    ] == ["3\n", "1\n2\n", "1\n2\n"]


def test_warehouse_load_infers_types_rescues_mismatches_and_overwrites_previous_load(
    spark, tmp_path
):
    out_dir = tmp_path / "out"
    load_warehouse_tables(spark, land(tmp_path / "monday", gone=[{"id": 1}]), out_dir)
    common_fields = {
        "Fee": 1,
        "fee": "2.5",
        "zip": "007",
        "record_id": "2026-01-01T13:00:00+01:00",
        "big": 2**53,
        "": None,
    }
    jobs = [
        *({"id": job_id, **common_fields} for job_id in range(9)),
        {"id": "x", "fee": "2,5", "big": 0.5},
        {"fee": 1},
        7,
    ]
    load_warehouse_tables(spark, land(tmp_path / "tuesday", jobs=jobs), out_dir)

    [(entity, table_df)] = open_warehouse(spark, out_dir).items()
    assert (entity, table_df.count()) == ("jobs", 10)
    assert table_df.where("id = 3").first().asDict() == {
        "account_id": 1,
        "record_id": "3",
        "big": 2**53,
        "c_": None,
        "fee": 2.5,
        "fee__2": 1,
        "id": 3,
        "record_id__2": NOON,
        "zip": "007",
    }
    rescued_df = read_published(spark, f"{out_dir}/rescued").select(
        "record_id", "key_name", "text"
    )
    assert_same_rows(
        rescued_df, [("x", "id", "x"), ("x", "fee", "2,5"), ("x", "big", "0.5")]
    )
    assert_same_rows(
        read_published(spark, f"{out_dir}/quarantine").select("problem"),
        [("no_id",), ("not_object",)],
    )


def test_rekeyed_exports_change_only_ids_and_references(spark, tmp_path):
    contacts = [{"id": "b", "n": [2**70, {"id": "b"}]}, {"id": 7}]
    tasks = [
        {"parentId": 5, "id": "5", "contactId": "7"},
        {"id": 6, "jobId": 7, "contactId": "", "ID": 6},
    ]
    out_dir = tmp_path / "out"
    rekey_for_destination(
        spark, land(tmp_path, contacts=contacts, tasks=tasks), out_dir
    )
    assert (
        read_export_text(out_dir / "exports/name=contacts.jsonl")
        == f'{{"id":1}}\n{{"id":2,"n":[{2**70},{{"id":"b"}}]}}\n'
    )
    assert read_export_text(out_dir / "exports/name=tasks.jsonl").splitlines() == [
        '{"parentId":1,"id":1,"contactId":1}',
        '{"id":2,"jobId":null,"contactId":null,"ID":6}',
    ]
    assert_same_rows(
        read_published(spark, f"{out_dir}/dangling"), [(1, "tasks", "6", "jobId", "7")]
    )
    assert read_published(spark, f"{out_dir}/id_map").count() == 4


def test_positions_are_contiguous_across_range_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(5000).selectExpr("id % 10 = 0 AS is_rare", "-id AS value")
    numbered_df = with_positions(df, ["is_rare"], ["value"]).select("value", "position")
    groups = (
        [value for value in range(-4999, 1) if (value % 10 == 0) == is_rare]
        for is_rare in (False, True)
    )
    assert_same_rows(
        numbered_df,
        [
            (value, position)
            for values in groups
            for position, value in enumerate(values)
        ],
    )


def test_merge_writes_complete_contacts_and_remaps_foreign_keys(
    spark, odd_dir, tmp_path
):
    merge_confirmed_contacts(spark, odd_dir, tmp_path)
    tables = Tables(odd_dir)
    groups = list(handover.merge_contact_groups(tables))
    survivors = {
        (row.account_id, row.record_id): ranked[0]
        for ranked, _ in groups
        for row in ranked[1:]
    }
    assert survivors

    def read_records_by_key(table_name, *key_columns):
        rows = collect_rows(
            read_published(spark, f"{tmp_path}/{table_name}").select(
                *key_columns, "record"
            )
        )
        return {row[:-1]: json.loads(row[-1]) for row in rows}

    def remap_contact_id(row):
        survivor = survivors.get((row.account_id, terms.text(row.value, "contactId")))
        return (
            row.value | {"contactId": survivor.value["id"]} if survivor else row.value
        )

    expected_contacts = {
        (ranked[0].account_id, ranked[0].record_id): record for ranked, record in groups
    }
    expected_records = {
        key: remap_contact_id(row)
        for key, row in terms.get_latest_records(tables).items()
        if row.entity != "contacts"
    }
    assert (
        read_records_by_key("contacts", "account_id", "contact_id") == expected_contacts
    )
    assert (
        read_records_by_key("records", "account_id", "entity", "record_id")
        == expected_records
    )
    expected_survivors = [
        (*key, survivor.record_id) for key, survivor in survivors.items()
    ]
    assert_same_rows(read_published(spark, f"{tmp_path}/survivors"), expected_survivors)
