"""Landing in bounded ranges, resuming, and fetching only what is asked for. The credentials are made up."""

import json
import os
from collections import Counter

import pytest
from pyspark import TaskContext

from pagelift.__main__ import main
from pagelift.errors import ApiError, RequestMismatchError
from pagelift.operators import landing
from pagelift.operators.landing import land_collection
from pagelift.operators.walk import extract_kept_elements
from pagelift.plans.single_export import export_entity
from pagelift.sources.paged_json import PagedJsonReader
from tests.support.compare import read_export_text, collect_rows
from tests.support.fake_api import TRANSPORT, FakeApi, make_records, open_transport

SMALL_BATCH_OPTIONS = {
    "take": 2,
    "num_partitions": 3,
    "pages_per_task": 4,
    "transport": TRANSPORT,
    "retries": 0,
}


def open_transport_that_dies_once():
    send = open_transport()

    def send_or_die(request):
        if (
            request.payload["skip"] == 38
            and TaskContext.get()
            and TaskContext.get().attemptNumber() == 0
        ):
            os._exit(1)
        return send(request)

    return send_or_die


def to_jsonl(records: list) -> str:
    return "".join(
        json.dumps(record, separators=(",", ":")) + "\n" for record in records
    )


@pytest.mark.parametrize("records", [40, 900])
def test_a_range_is_bounded_however_long_the_collection_is(
    tmp_path, monkeypatch, records
):
    monkeypatch.setenv("PAGELIFT_API_KEY", "made-up-key")
    reader = PagedJsonReader(
        {
            "base_url": FakeApi(tmp_path, make_records(records)).url,
            "entity": "jobs",
            **SMALL_BATCH_OPTIONS,
        }
    )
    by_task = [
        [page[1] for page in reader.read(pages)] for pages in reader.partitions()
    ]
    assert max(map(len, by_task)) == 4 and sum(by_task, []) == list(
        range(records // 2 + 1)
    )


def test_a_lost_task_fetches_only_its_own_range_again(spark, tmp_path, monkeypatch):
    tasks, stage = [], landing.stage
    monkeypatch.setattr(
        landing,
        "stage",
        lambda rows: (saved := stage(rows), tasks.append(len(saved.inputFiles())))[0],
    )
    api = FakeApi(tmp_path, make_records(61))
    options = {"transport": f"{__name__}:open_transport_that_dies_once"}
    landed = land_collection(
        spark, base_url=api.url, entity="jobs", **SMALL_BATCH_OPTIONS | options
    )
    elements = collect_rows(
        extract_kept_elements(landed.pages).select("seq_no", "record")
    )
    assert sorted(elements) == [(number, f'{{"id":{number}}}') for number in range(61)]
    assert [
        skip for (skip, _), times in Counter(api.paging()).items() if times > 1
    ] == [32, 34, 36]
    assert tasks == [3, 3, 3]


@pytest.mark.parametrize("partitions", [1, 2])
def test_a_cap_counts_the_over_full_pages_of_earlier_waves(spark, tmp_path, partitions):
    api = FakeApi(
        tmp_path, make_records(99), answers={0: (200, json.dumps(make_records(5)))}
    )
    options = SMALL_BATCH_OPTIONS | {
        "num_partitions": partitions,
        "pages_per_task": 4 // partitions,
    }
    assert (
        land_collection(
            spark, base_url=api.url, entity="jobs", max_records=14, **options
        ).record_count
        == 14
    )
    assert api.paging()[-1] == (10, 1)


def test_a_stopped_export_resumes_but_only_under_the_same_request(spark, tmp_path):
    api = FakeApi(tmp_path / "service", make_records(41), answers={30: (503, "down")})

    def export(**changes):
        options = {
            "entity": "contracts",
            "filters": {"filter": {"a": 1, "b": 2}},
            **SMALL_BATCH_OPTIONS,
            **changes,
        }
        folders = {"out_dir": tmp_path / "out", "landing_dir": tmp_path / "pages"}
        return export_entity(spark, base_url=api.url, **folders, **options)

    with pytest.raises(ApiError, match="503"):
        export()
    api.serve(make_records(41))
    before = Counter(api.paging())
    for other in (
        {"filters": {"filter": {"a": 1}}},
        {"take": 3},
        {"max_records": 9},
        {"default_body": "{}"},
    ):
        with pytest.raises(RequestMismatchError, match='"b": 2'):
            export(**other)
    assert Counter(api.paging()) == before

    count, folder = export(
        filters={"sort": "", "filter": {"b": 2, "a": 1}},
        num_partitions=1,
        pages_per_task=50,
    )
    assert (count, read_export_text(folder)) == (41, to_jsonl(make_records(41)))
    assert list(Counter(api.paging()) - before) == [
        (skip, 2) for skip in range(30, 42, 2)
    ]

    finished = api.paging()
    assert export(out_format="csv").record_count == 41 and api.paging() == finished


def test_the_command_line_leaves_exactly_the_file_asked_for(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr("pagelift.__main__.build_session", lambda: spark)
    api = FakeApi(tmp_path / "service", make_records(2))
    file = tmp_path / "out" / "contacts.csv"
    command = [
        "export",
        "contacts",
        api.url,
        "--format",
        "csv",
        "--output",
        str(file),
        "--transport",
        TRANSPORT,
    ]
    main(command)
    assert capsys.readouterr().out == f"2 records written to {file}\n"

    api.serve(make_records(5), answers={0: (404, "gone")})
    with pytest.raises(SystemExit, match="404"):
        main(command)
    assert (
        list(file.parent.iterdir()) == [file]
        and file.read_bytes() == b"id\r\n0\r\n1\r\n"
    )
