"""WARC reader and writer tests. All pages, embedded records and corrupt files are synthetic."""

import gzip
import hashlib
import time
import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagelift.llm.warc_reader import _GzipSplit, _Split, index_records, read_warc
from pagelift.llm.warc_writer import write_warc
from pagelift.operators import joins
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)

PAGE_SCHEMA = "page_id bigint, url string, html string"
HEADER_LINES = [
    "WARC/1.1",
    "A: WARC/1.1",
    " WARC/1.1",
    " folded",
    "Content-Length: 0",
    "content-length: 2",
    "",
    "\r\n",
]


def record(block: str, fields: str = "WARC-Type: resource") -> str:
    return f"WARC/1.0\r\n{fields}\r\nContent-Length: {len(block.encode())}\r\n\r\n{block}\r\n\r\n"


def read_sequentially(path: Path) -> list[tuple[int, str]]:
    """Scan the file from the start and return the offset and type of each record."""
    records = []
    with path.open("rb") as file:
        while first_line := file.readline():
            assert first_line == b"WARC/1.1\r\n"
            offset = file.tell() - len(first_line)
            fields = dict(
                line.decode()[:-2].split(": ", 1)
                for line in iter(file.readline, b"\r\n")
            )
            file.read(int(fields["Content-Length"]))
            assert (
                file.read(4) == b"\r\n\r\n"
                and {"WARC-Record-ID", "WARC-Date"} <= fields.keys()
            )
            records.append((offset, fields["WARC-Type"]))
    return records


@pytest.mark.parametrize(
    ("split_bytes", "broadcast_bytes"), [(2**24, 2**25), (1500, 2**25), (2**24, 0)]
)
def test_pages_round_trip(spark, tmp_path, monkeypatch, split_bytes, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    embedded_warc = (
        record(record("inner") * 3) * 40 + "WARC/1.1\r\nContent-Length: 4\r\n\r\nlast"
    )
    htmls = [
        *EDGE_CASE_TEXTS,
        embedded_warc,
        generate_text(1, 6000),
        *["é" * 500, "x" * 999, "\r\n\r\n"] * 3,
    ]
    pages = [(n, f"https://a.example/{n}", html) for n, html in enumerate(htmls)]
    pages += [
        (None, None, "é" * 500),
        (-5, "a b\r\nWARC-Type: x" + "y" * 9000, embedded_warc),
        *[(99, "", "z" * 2000)] * 2,
    ]
    output_dir = tmp_path / "some 100% archives"
    write_warc(spark.createDataFrame(pages, PAGE_SCHEMA).coalesce(2), str(output_dir))

    def build_expected_row(page_id, html) -> tuple:
        payload = (html or "").encode()
        canonical_id = max(
            other_id
            for other_id, _, other_html in pages
            if other_html == html and other_id is not None
        )
        is_revisit = len(payload) >= 1000 and canonical_id != page_id
        type_and_reference = (
            ("revisit", canonical_id) if is_revisit else ("response", None)
        )
        return (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_reference,
        )

    index_df = index_records(read_warc(spark, str(output_dir), split_bytes))
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert collect_sorted_rows(index_df, *columns) == sort_rows(
        build_expected_row(page_id, html) for page_id, _, html in pages
    )
    sequential_rows = (
        row for path in output_dir.glob("part-*") for row in read_sequentially(path)
    )
    assert collect_sorted_rows(index_df, "offset", "record_type") == sort_rows(
        sequential_rows
    )


def test_reads_third_party_and_corrupt_archives(spark, tmp_path):
    first = record("one", "warc-type:resource\r\nNote: folded\r\n over lines")
    second = record(record("quoted"))
    dangling_revisit = record(
        "", "WARC-Type: revisit\r\nWARC-Refers-To: <urn:uuid:elsewhere>"
    )
    files = {
        "whole": first + second + dangling_revisit,
        "torn": first + second[:-3],
        "other": f"junk {first}",
        "empty": "",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content.encode())
    index_df = index_records(read_warc(spark, str(tmp_path), 64))
    result_df = index_df.selectExpr(
        "substring_index(path, '/', -1)", "offset", "record_type", "payload_bytes"
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        [
            ("whole", 0, "resource", 3),
            ("whole", len(first), "resource", len(record("quoted"))),
            ("whole", len(first + second), "revisit", None),
            ("torn", 0, "resource", 3),
            ("torn", len(first), "damaged", None),
            ("other", 0, "damaged", None),
        ]
    )


def test_gzip_members_embedded_in_payload_are_not_parsed_as_records(spark, tmp_path):
    blocks = [b"first", gzip.compress(record("quoted").encode()) * 20, b"last"]
    records = [
        b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(block), block)
        for block in blocks
    ]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(gzip.compress(raw_record, compresslevel=0) for raw_record in records)
    )
    assert collect_sorted_rows(
        read_warc(spark, str(tmp_path), 500), "payload"
    ) == sort_rows(zip(blocks))


@pytest.mark.parametrize("split_bytes", [2**24, 20_000])
def test_reads_header_with_thousands_of_fields(spark, tmp_path, split_bytes):
    fields = "WARC-Type: resource" + "".join(
        f"\r\nNote-{n}: WARC/1.1" for n in range(3000)
    )
    records = [
        text.encode()
        for text in (record("first"), record("wide", fields), record("last"))
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    expected = [("resource", payload) for payload in (b"first", b"wide", b"last")] * 2
    assert collect_sorted_rows(
        read_warc(spark, str(tmp_path), split_bytes), "record_type", "payload"
    ) == sort_rows(expected)


def test_rejects_multi_record_gzip_member_early_but_accepts_large_record():
    def profile_scan(text: str) -> tuple[int, int]:
        data = gzip.compress(text.encode(), compresslevel=1)
        tracemalloc.start()
        num_candidates = len(
            _GzipSplit(pa.BufferReader(data), "a.warc.gz", len(data), 0, 100).pointers()
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        return num_candidates, peak_bytes

    # Run this case first so pyarrow's lazy imports don't inflate the peak memory checked below.
    assert profile_scan(record(generate_text(1, 5000) * 200))[0] == 1
    num_candidates, peak_bytes = profile_scan(record(generate_text(1, 5000)) * 1000)
    assert num_candidates == 0 and peak_bytes < 5 * 2**20


def make_split(text: str) -> _Split:
    data = text.encode()
    return _Split(pa.BufferReader(data), "a.warc", len(data), 0, len(data))


@pytest.mark.parametrize(
    ("ending", "candidates"), [("Content-Length: 0\r\n\r\n", 50_001), ("no field", 1)]
)
def test_scans_fields_containing_magic_bytes_in_linear_time(ending, candidates):
    start_time = time.process_time()
    assert (
        len(make_split(record("Note: WARC/1.1\r\n" * 50_000 + ending)).pointers())
        == candidates
    )
    assert time.process_time() - start_time < 10


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(HEADER_LINES), min_size=5))
def test_overlapping_headers_match_individually_parsed_headers(lines):
    split = make_split("\r\n".join(lines) + "\r\n" * 4)
    magic_offsets = [match.start() for match in split.magic.finditer(split.data)]
    expected = [
        (offset, candidate.successor)
        for offset in magic_offsets
        if (candidate := split._candidate(offset))
    ]
    assert list(split._successors(iter(magic_offsets))) == expected
