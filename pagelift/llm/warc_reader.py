"""Read WARC archives of any size in splits, without mistaking records embedded in payloads for real ones.

A task cannot tell whether a ``WARC/1.1`` in its split is a record boundary, so it treats each as a candidate whose
``Content-Length`` points to a successor. The real records are the candidates reachable from the start of the file.
They are found by pointer jumping: first within each split, then in Spark over the few pointers that cross splits.
Only offsets are shuffled. In a ``.gz`` archive, each record is a gzip member, so the members are the candidates.
"""

import math
import re
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, sha1
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from pagelift.operators.joins import attach
from pagelift.storage import checkpoint, observed, stage
from pagelift.task_files import resolve_filesystem

SPLIT_BYTES = 16 * 2**20

_MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
_MAGIC_BYTES = 10
# The match stops at the first non-field line, so text with many magic strings is not rescanned for each one.
_HEADER_PATTERN = re.compile(
    _MAGIC.pattern + rb"((?:[^\s:]++:.*+\n(?:[ \t].*+\n)*+)*+)(\r\n)?"
)
_FIELD_PATTERN = re.compile(r"([^\s:]+):(.*(?:\n[ \t].*)*)", re.ASCII)
_BLANK_LINE = b"\r\n\r\n"
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload": pa.binary(),
    }
)


def read_warc(
    spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the archives in ``folder`` into one row per record. Tasks open the files with ``pyarrow.fs``.

    The columns are ``path``, ``offset``, ``record_type``, ``record_id``, ``refers_to_record``, ``page_id``, ``url`` and
    ``payload`` (the content block without its HTTP headers). Missing fields are null. If a file is truncated or is not
    valid WARC, nothing after that point can be verified, so a final row of type ``damaged`` reports the offset.
    """
    files = (
        spark.read.format("binaryFile")
        .load(folder)
        .selectExpr("path", "length AS size")
        .where("size > 0")
    )
    files, metrics = observed(
        checkpoint,
        files,
        most=F.max("size"),
        splits=F.sum(ceil(col("size") / split_bytes)),
    )
    num_tasks = max(metrics["splits"] or 1, spark.sparkContext.defaultParallelism)
    splits = files.selectExpr(
        "*", f"explode(sequence(0, size - 1, {split_bytes})) AS offset"
    )

    def map_splits(
        starts: DataFrame,
        func: Callable[[_Split], pa.RecordBatch],
        schema: StructType | str,
    ) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                with _open(row["path"]) as file:
                    split_cls = _GzipSplit if row["path"].endswith(".gz") else _Split
                    yield func(
                        split_cls(
                            file,
                            **row,
                            end=(row["offset"] // split_bytes + 1) * split_bytes,
                        )
                    )

        return (
            starts.select("path", "size", "offset")
            .repartition(num_tasks, "path", "offset")
            .mapInArrow(run, schema)
        )

    pointers = stage(
        map_splits(
            splits,
            _Split.pointers,
            "path string, size long, offset long, successor long",
        )
    )
    first_offsets = _find_first_record_offsets(
        files, pointers, math.ceil((metrics["most"] or 0) / split_bytes)
    )
    return map_splits(first_offsets, _Split.records, from_arrow_schema(_RECORD_SCHEMA))


def index_records(records: DataFrame) -> DataFrame:
    """Replace each record's payload with ``payload_bytes`` and ``payload_digest`` (hex SHA-1).

    A revisit record takes these values from the response it references, and ``refers_to`` is that response's
    ``page_id``. All three are null if the response is not in ``records``.
    """
    payload_stats = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": sha1("payload"),
    }
    index = stage(records.withColumns(payload_stats).drop("payload"))
    revisits = index.where("record_type = 'revisit'").drop(*payload_stats)
    responses = index.where("record_type = 'response'").selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", *payload_stats
    )
    referenced = attach(
        responses,
        revisits.select("refers_to_record").distinct(),
        ["refers_to_record"],
        "left_semi",
    )
    resolved = attach(
        revisits,
        referenced.dropDuplicates(["refers_to_record"]),
        ["refers_to_record"],
        "left",
    )
    return index.where("NOT record_type <=> 'revisit'").unionByName(
        resolved, allowMissingColumns=True
    )


def _find_first_record_offsets(
    files: DataFrame, pointers: DataFrame, max_splits: int
) -> DataFrame:
    """Return the ``offset`` of the first real record in each split that contains a record start.

    Each iteration adds the successors of the records reached so far, then doubles the hop count of every pointer.
    """
    join_keys = ["path", "size", "offset"]
    reachable = files.withColumn("offset", lit(0).cast("long"))
    pointers = pointers.where("successor < size")
    targets = reachable.union(pointers.select("path", "size", "successor")).distinct()
    jumps = pointers.join(targets, join_keys, "left_semi")
    for _ in range(max(max_splits - 1, 0).bit_length()):
        jumps = stage(jumps)
        reachable = stage(
            reachable.union(reachable.join(jumps, join_keys).drop("offset"))
        )
        first_hops = jumps.selectExpr(
            "path", "size", "offset AS origin", "successor AS offset"
        )
        jumps = first_hops.join(jumps, join_keys).selectExpr(
            "path", "size", "origin AS offset", "successor"
        )
    return reachable


def _open(path: str) -> pa.NativeFile:
    filesystem, file_path = resolve_filesystem(path)
    return filesystem.open_input_file(file_path)


class _Candidate(NamedTuple):
    fields: dict[str, str]
    read_block: Callable[[], bytes]
    successor: int


def _read_header(
    read: Callable[[int, int], bytes], offset: int
) -> re.Match[bytes] | None:
    """Match the header at ``offset``: the magic string, all fields, and the terminating blank line if present."""
    read_size = 2**10
    while (
        header := _HEADER_PATTERN.match(data := read(offset, read_size))
    ) and not header[2]:
        if len(data) < read_size or b"\n" in data[header.end() :]:
            break
        read_size *= 8
    return header


def _parse_candidate(
    read: Callable[[int, int], bytes], offset: int, header: re.Match[bytes] | None
) -> _Candidate | None:
    """Parse the candidate record at ``offset``.

    Return None unless it has a complete ``header``, a valid ``Content-Length`` and a terminator after its block.
    """
    raw_fields = (
        _FIELD_PATTERN.findall(header[1].decode(errors="replace"))
        if header and header[2]
        else ()
    )
    fields = {name.lower(): value.strip(" \t\r") for name, value in raw_fields}
    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        return None
    start = offset + header.end()
    length = int(fields["content-length"])
    if read(start + length, len(_BLANK_LINE)) != _BLANK_LINE:
        return None
    return _Candidate(
        fields, lambda: read(start, length), start + length + len(_BLANK_LINE)
    )


class _Split:
    """A reader for the records that start between ``offset`` and ``end`` of a file. The last may extend past ``end``."""

    magic = _MAGIC

    def __init__(
        self, file: pa.NativeFile, path: str, size: int, offset: int, end: int
    ):
        self.file = file
        self.path = path
        self.size = size
        self.offset = offset
        self.end = min(end, size)
        self.data = file.read_at(min(end + _MAGIC_BYTES - 1, size) - offset, offset)

    def pointers(self) -> pa.RecordBatch:
        """Map each candidate to the first offset its chain reaches past the split. Drop chains that break earlier."""
        magic_offsets = (
            self.offset + match.start() for match in self.magic.finditer(self.data)
        )
        offsets, successors = (
            np.array(list(self._successors(magic_offsets)), np.int64).reshape(-1, 2).T
        )
        while (in_split := np.isin(successors, offsets)).any():
            successors[in_split] = successors[
                np.searchsorted(offsets, successors[in_split])
            ]
        exits_split = successors >= self.end
        file_cols = {
            "path": pa.repeat(self.path, exits_split.sum()),
            "size": pa.repeat(self.size, exits_split.sum()),
        }
        return pa.record_batch(
            {
                **file_cols,
                "offset": offsets[exits_split],
                "successor": successors[exits_split],
            }
        )

    def records(self) -> pa.RecordBatch:
        """Read the split's records sequentially from ``offset``, which must be a known record boundary."""
        rows, offset = [], self.offset
        while offset < self.end and (record := self._candidate(offset)):
            rows.append({"path": self.path, "offset": offset, **self._contents(record)})
            offset = record.successor
        if offset < self.end:
            rows.append({"path": self.path, "offset": offset, "record_type": "damaged"})
        return pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    def _successors(self, magic_offsets: Iterator[int]) -> Iterator[tuple[int, int]]:
        """Yield each candidate's offset and successor, scanning a header once even if it contains magic strings.

        A magic string at the end of a field starts a candidate that shares the rest of the header. It has the same
        successor, provided the rest begins with a field and includes the last ``Content-Length``, which overrides any
        earlier ones.
        """
        header_end = 0
        for offset in magic_offsets:
            if offset >= header_end:
                header = _read_header(self._read, offset)
                candidate = _parse_candidate(self._read, offset, header)
                header_end = offset + header.end()
                content_length_offset = offset + header[0].lower().rfind(
                    b"\ncontent-length:"
                )
            if (
                candidate
                and offset < content_length_offset
                and self._read(offset + _MAGIC_BYTES, 1) not in b" \t"
            ):
                yield offset, candidate.successor

    def _candidate(self, offset: int) -> _Candidate | None:
        return _parse_candidate(self._read, offset, _read_header(self._read, offset))

    def _contents(self, record: _Candidate) -> dict:
        get_field = record.fields.get
        block = record.read_block()
        page_id = (
            int(get_field("page-id"))
            if re.fullmatch("-?[0-9]{1,19}", get_field("page-id", ""))
            else math.inf
        )
        return {
            "record_type": get_field("warc-type"),
            "record_id": get_field("warc-record-id"),
            "refers_to_record": get_field("warc-refers-to"),
            "page_id": page_id if -(2**63) <= page_id < 2**63 else None,
            "url": get_field("warc-target-uri"),
            "payload": (
                block.partition(_BLANK_LINE)[2]
                if "application/http" in get_field("content-type", "")
                else block
            ),
        }

    def _read(self, offset: int, count: int) -> bytes:
        start = offset - self.offset
        if start + count <= len(self.data):
            return self.data[start : start + count]
        return (
            self.file.read_at(min(count, self.size - offset), offset)
            if offset < self.size
            else b""
        )


class _GzipSplit(_Split):
    """A split whose candidates are gzip members with exactly one record. A successor starts where its member ends."""

    magic = re.compile(rb"\x1f\x8b\x08")

    def _successors(self, magic_offsets: Iterator[int]) -> Iterator[tuple[int, int]]:
        return (
            (offset, candidate.successor)
            for offset in magic_offsets
            if (candidate := self._candidate(offset))
        )

    def _candidate(self, offset: int) -> _Candidate | None:
        """Parse the gzip member at ``offset``, or return None unless it contains exactly one record.

        Large members are checked each time their decompressed size doubles, so invalid ones are rejected early.
        """

        def parse_first_record() -> tuple[bytes, _Candidate | None]:
            data = b"".join(decompressed_chunks)
            return data, _parse_candidate(
                lambda start, count: data[start : start + count],
                0,
                _HEADER_PATTERN.match(data),
            )

        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        decompressed_chunks = []
        end = offset
        size, next_check_size = 0, 2**20
        try:
            while not decompressor.eof and (chunk := self._read(end, 2**14)):
                decompressed_chunks.append(decompressor.decompress(chunk))
                end, size = end + len(chunk), size + len(decompressed_chunks[-1])
                if size > next_check_size:
                    (data, candidate), next_check_size = parse_first_record(), 2 * size
                    if (
                        not data.startswith(b"WARC/")
                        or candidate
                        and candidate.successor < size
                    ):
                        return None
        except zlib.error:
            return None
        data, candidate = parse_first_record()
        is_single_record = (
            decompressor.eof and candidate and candidate.successor == len(data)
        )
        return (
            candidate._replace(successor=end - len(decompressor.unused_data))
            if is_single_record
            else None
        )
