"""Tests that streaming results match batch results despite micro-batching, reordering, duplicates and restarts."""

import json
import random
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from pagelift.sinks import upserts
from pagelift.sinks.tables import Table, read_appended, read_published
from pagelift.sources.tables import read_table
from pagelift.streaming import api, pages, records
from pagelift.streaming.runner import Pace
from tests.support.brute_force import compute_expected_rows, terms
from tests.support.brute_force.api import fetch
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.concurrently import get_selected_jobs
from tests.support.fake_api import open_transport
from tests.support.jobs import STREAM_INPUTS
from tests.support.tables import Tables, append_rows


def run_interrupted(spark, job, tables, folder):
    """Simulate a crash before the second micro-batch commits, then replay it and run a third that triggers compaction."""
    table_name = STREAM_INPUTS[job]
    rows = getattr(tables, table_name)
    rows = random.Random(7).sample(rows + rows[::3], len(rows) + len(rows[::3]))
    append_rows(folder, "export_runs", tables.export_runs)
    append_rows(folder, table_name, rows[0::3])
    append_rows(folder, table_name, rows[1::3])
    job(spark, str(folder), str(folder / "out"), Pace(files_per_batch=1))

    for commit_file in (folder / "out/checkpoint/commits").glob("*1*"):
        commit_file.unlink()
    append_rows(folder, table_name, rows[2::3])
    return (
        collect_rows(
            job(spark, str(folder), str(folder / "out"), Pace(files_per_batch=1))
        ),
        folder / "out",
    )


@pytest.fixture(scope="module")
def interrupted(request, spark, odd_dir, tmp_path_factory):
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(upserts, "COMPACT_EVERY", 2)
        return {
            job: pool.submit(
                run_interrupted,
                spark,
                job,
                Tables(odd_dir),
                tmp_path_factory.mktemp("stream"),
            )
            for job in dict.fromkeys(get_selected_jobs(request))
        }


@pytest.mark.parametrize("job", STREAM_INPUTS)
def test_restart_causes_no_data_loss_or_duplicates(job, interrupted, odd_dir):
    assert_same_rows(
        interrupted[job].result()[0], compute_expected_rows(job.__name__, odd_dir)
    )


@pytest.mark.parametrize("job", [records.stream_header_keys])
def test_each_header_key_is_emitted_once(job, interrupted, spark):
    header_rows, out_dir = interrupted[job].result()
    assert_same_rows(
        read_appended(spark, f"{out_dir}/new_keys").select("entity", "key_name"),
        [row[:2] for row in header_rows],
    )


@pytest.mark.parametrize("job", [records.stream_export_folder])
def test_truncated_files_are_reported(job, interrupted, spark, odd_dir):
    tables = Tables(odd_dir)
    truncated_run_ids = {
        f.run_id
        for f in tables.export_files
        if f.out_format == "jsonl" and f.content[-1:] not in ("", "\n")
    }
    reported_df = read_appended(spark, f"{interrupted[job].result()[1]}/torn_files")
    assert (
        {row.run_id for row in reported_df.collect()}
        == truncated_run_ids & {run.run_id for run in tables.export_runs}
        != set()
    )


@pytest.mark.parametrize("job", [records.stream_upsert_records])
def test_quarantine_deduplicates_redelivered_rows(job, interrupted, spark, odd_dir):
    invalid_rows = [
        row
        for row in Tables(odd_dir).landed_records
        if not terms.record_id(terms.parse_json(row.record))
    ]
    assert_same_rows(
        records.open_quarantine(spark, interrupted[job].result()[1])
        .read()
        .drop("problem"),
        invalid_rows,
    )


def test_out_of_order_pages_are_buffered_once(spark, tmp_path):
    noon = datetime(2026, 1, 1, 12)
    append_rows(
        tmp_path, "export_runs", [(1, 1, "jobs", 1, None, None, None, None, noon)]
    )
    for batch in ([1, 2], [3], [5], [0], [4]):
        page_rows = [
            (1, 1, "jobs", page_no, page_no, 1, "", 200, True, "[7]", 1, noon, noon)
            for page_no in batch
        ]
        append_rows(tmp_path, "api_pages", page_rows)
        emitted_df = pages.stream_pages_to_records(spark, tmp_path, tmp_path / "out")
    assert_same_rows(emitted_df.select("seq_no", "page_no"), [(i, i) for i in range(6)])
    assert_same_rows(
        read_appended(spark, f"{tmp_path}/out/waiting").select("page_no"),
        [(1,), (2,), (3,), (5,)],
    )


def test_paged_source_resumes_from_committed_offsets(spark, odd_dir, tmp_path):
    original_commit = Table.commit

    def fail_on_second_offset_commit(table, rows, number=None):
        if table.path.endswith("positions") and number == 1:
            raise OSError("stopped")
        return original_commit(table, rows, number)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped"
    ):
        patch.setattr(Table, "commit", fail_on_second_offset_commit)
        api.stream_paged_source(spark, odd_dir, tmp_path, max_batch_pages=1)

    elements_df = api.stream_paged_source(
        spark, odd_dir, tmp_path, first_batch_pages=3, max_batch_pages=1
    )
    page_counts_df = (
        spark.read.parquet(f"{tmp_path}/pages").groupBy("commit", "account_id").count()
    )
    assert {row["count"] for row in page_counts_df.collect()} == {1}
    assert_same_rows(elements_df, compute_expected_rows("stream_paged_source", odd_dir))
    expected_halted = [
        (f.account.account_id, f.pages[-1].skip)
        for f in fetch(Tables(odd_dir), "GET", "/api/activities")
        if f.failed
    ]
    assert_same_rows(
        read_published(spark, f"{tmp_path}/halted").drop("error"), expected_halted
    )
