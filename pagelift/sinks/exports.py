"""Write any number of ordered JSONL and CSV exports with a single shuffle.

An export is a directory, such as ``name=contacts.csv/account_id=7``, whose part files form one UTF-8 file when
concatenated in name order. A large export is spread across many tasks. Exports not included in a write are unchanged.

An existing export is fully overwritten, and only after the lines of all exports have been persisted and counted. A new
export is written directly to its destination, so a failed write can leave it incomplete until the next write
overwrites it. ``_destinations`` tracks each write's exports, to tell new from existing ones without a file listing.

A CSV export with a wide header (see :mod:`operators.headers`) needs several writes, since even its header line is split
across tasks. It is staged in ``_drafts`` and then renamed into place, and any previous version is kept in ``_earlier``.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    raise_error,
    size,
    struct,
    transform,
    transform_values,
    when,
)

from pagelift.functions import json_text
from pagelift.functions.binding import let, takes_names
from pagelift.functions.csv_text import join_cells, quote_cell
from pagelift.functions.folders import (
    build_partition_path,
    folder_pieces,
    segment_column_name,
)
from pagelift.operators.headers import Headers, headers
from pagelift.operators.joins import Lookup, attach
from pagelift.operators.records import with_keys
from pagelift.sinks import wide_csv
from pagelift.sinks.counts import LineTotals, WriteCounter, line_totals
from pagelift.sinks.parts import PartWriter
from pagelift.sinks.tables import Table
from pagelift.storage import checkpoint, has_content, replace_folder

#: The only string key, escaped as described in :mod:`functions.folders`. All other keys are integers.
NAME = "name"
PART_LINES = 50_000
#: The writer option that sets the part file prefix, and a prefix that sorts before the default ``part-00000``.
PART_PREFIX = "mapreduce.output.basename"
HEADER_PARTS = "part--header"
_EXPORTS_PER_TASK = 200
# Spark pads a part file's task number to five digits and its per-task file counter to three. Staying well below both
# limits keeps the part files in order when sorted by name.
_MAX_TASKS = 50_000
_PARTS_PER_TASK = 100
_IS_CSV = "out_format = 'csv'"
_IS_RECORD_COLUMN = "record IS NOT NULL AS is_record"
# Valid JSON has line breaks only between tokens, so they can safely be replaced with spaces.
JSONL_LINE = r"replace(replace(record, '\n', ' '), '\r', ' ')"


@dataclass(frozen=True)
class ExportFolder:
    """An output directory for exports. ``keys`` are the columns that identify an export.

    Lines are sorted by ``seq_no``, the zero-based index of each element in its export, or by the ``order`` columns if
    given. Using ``order`` costs a sampling pass and deduplicates each export's rows on those columns. ``single_file``
    produces one part file per export, plus two for a wide header, at the cost of writing each in a single task.
    """

    path: str
    keys: Sequence[str]
    order: Sequence[str] | None = None
    single_file: bool = False

    def write(self, elements: DataFrame, exports: DataFrame) -> DataFrame:
        """Write ``exports`` (keys, ``out_format``, ``record_count``); return them with ``column_count`` and ``path``.

        ``elements`` has the key and sort columns, ``out_format`` and the JSON string ``record``. JSONL has one value
        per line. CSV has CRLF-terminated rows, and its header is the union of the export's JSON keys in first-seen
        order; a cell is the value as text, or empty if null or missing. An export with no elements, or a CSV export
        with no JSON keys, is an empty file. A CSV element that is not an object fails the job before anything is
        written. If ``elements`` has a ``keys`` column, it must be cheap to read twice; otherwise it is computed once.

        Lines are counted as they are written, and ``RowCountMismatchError`` is raised unless every export matches its
        ``record_count``, so the returned counts reflect the files. Lines that overwrite an export are first
        checkpointed to shared storage and counted there too, so a mismatch leaves all existing exports unchanged.
        """
        plan = self._plan(exports.select(*self.keys, "out_format", "record_count"))
        metrics = plan.observed
        counter = WriteCounter(self.keys)
        expected, num_empty, csv_headers = (
            LineTotals(metrics["lines"], metrics["checksum"]),
            metrics["empty_jsonl"],
            None,
        )
        rows = elements.select(*self.keys, *self._order, "out_format", "record")
        if metrics["csv"]:
            keyed_df = (
                elements
                if "keys" in elements.columns
                else checkpoint(with_keys(rows, _IS_CSV))
            )
            csv_headers = self._headers(keyed_df.where(_IS_CSV))
            narrow_headers = csv_headers.by_group.where("header IS NOT NULL").select(
                *self.keys, "header"
            )
            rows = attach(
                keyed_df.select(*rows.columns), narrow_headers, self.keys, "left"
            )
            # Header rows have null sort columns and a null record, so they sort first.
            rows = rows.where("out_format = 'jsonl' OR header IS NOT NULL").unionByName(
                narrow_headers.rows, True
            )
            line = when(isnull("header"), expr(JSONL_LINE)).otherwise(
                _csv_line("record", "header")
            )
            result_df = attach(
                plan.rows,
                csv_headers.by_group.select(*self.keys, "width"),
                self.keys,
                "left",
            ).selectExpr(
                "* EXCEPT (width)",
                "IF(out_format = 'csv', int(coalesce(width, 0)), NULL) AS column_count",
            )
            if (
                num_headerless := metrics["csv"]
                - csv_headers.by_group.observed["headers"]
            ):
                totals = line_totals(
                    self.keys, expr("IF(column_count = 0, 0, record_count)")
                )
                expected, num_empty = (
                    LineTotals(*result_df.agg(*totals.values()).first()),
                    num_empty + num_headerless,
                )
        else:
            rows = checkpoint(rows) if len(metrics["routes"]) > 1 else rows
            line = expr(JSONL_LINE)
            result_df = plan.rows.withColumn("column_count", expr("int(NULL)"))

        tasks = task_count(
            rows.sparkSession,
            metrics["lines"] // PART_LINES + metrics["exports"] // _EXPORTS_PER_TASK,
        )
        if has_wide_headers := bool(csv_headers and csv_headers.wide_columns):
            staging = replace(self, path=f"{self.path}/_drafts/{uuid.uuid4().hex}")
            staging._write_wide(keyed_df, csv_headers, tasks, metrics, counter)

        def write_route(route: Row, lines: DataFrame, lines_per_file: int) -> None:
            self._writer(
                counter.counting(lines, col("is_record")), col("line"), *route
            ).write_lines(lines_per_file)
            if num_empty:
                empty_df = result_df.where(
                    "record_count = 0 OR column_count = 0"
                ).where(_route_predicate(route))
                empty_df = empty_df.repartition(
                    task_count(empty_df.sparkSession, num_empty // _EXPORTS_PER_TASK),
                    *self.keys,
                )
                self._writer(empty_df, expr("string(NULL)"), *route).write_empty()

        pending_counter = WriteCounter(self.keys)
        pending_overwrites = []
        for route in metrics["routes"]:
            route_keys = plan.where(_route_predicate(route)).select(*self.keys)
            route_df = (
                attach(rows, route_keys, self.keys, "left_semi")
                if len(metrics["routes"]) > 1
                else rows
            )
            partitioned_df, lines_per_file = self._share(
                route_df, tasks, metrics["lines"], metrics["largest"]
            )
            lines = partitioned_df.select(
                *self.keys, *self._order, line.alias("line"), expr(_IS_RECORD_COLUMN)
            )
            if route.exists:
                pending_overwrites.append(
                    (
                        route,
                        checkpoint(pending_counter.counting(lines, col("is_record"))),
                        lines_per_file,
                    )
                )
            else:
                write_route(route, lines, lines_per_file)
        counter.confirm(expected, pending_counter)
        for overwrite in pending_overwrites:
            write_route(*overwrite)
        counter.confirm(expected)
        if has_wide_headers:
            self._swap_in(staging, csv_headers.by_group.rows.where("header IS NULL"))
        return result_df.drop("route").withColumn("path", self.export_path())

    def export_path(self) -> Column:
        """Return the directory of the export identified by each row's keys."""
        partition_paths = (
            build_partition_path(key, col(key).cast("string")) for key in self.keys
        )
        return concat_ws("/", lit(self.path), *partition_paths)

    @property
    def _order(self) -> Sequence[str]:
        return self.order or ["seq_no"]

    @property
    def _pieces(self) -> Column:
        return size(folder_pieces(NAME)) if NAME in self.keys else lit(1)

    def _plan(self, exports: DataFrame) -> Lookup:
        """Record each export with its ``route``: whether it ``exists``, and its name's segment count (``pieces``)."""
        spark = exports.sparkSession
        path = f"{self.path}/_destinations"
        destinations = Table(spark, path, exports.select(*self.keys).schema)
        is_tracked = bool(destinations.commits())
        if is_tracked:
            existing_df = (
                destinations.read_all().distinct().withColumn("exists", lit(True))
            )
            exports = exports.join(existing_df, list(self.keys), "left").fillna(False)
        else:
            # A directory populated by another writer has unknown contents, so every write to it is an overwrite.
            is_tracked = not has_content(spark, self.path)
            exports = exports.withColumn("exists", lit(not is_tracked))
        routed_df = exports.withColumn(
            "route", struct("exists", self._pieces.alias("pieces"))
        ).drop("exists")
        return Lookup.of(
            routed_df,
            Table(spark, path, routed_df.schema).commit if is_tracked else checkpoint,
            routes=expr("collect_set(route)"),
            exports=expr("count(*)"),
            largest=expr("coalesce(max(record_count), 0)"),
            csv=expr("count_if(out_format = 'csv')"),
            empty_jsonl=expr("count_if(out_format = 'jsonl' AND record_count = 0)"),
            **line_totals(self.keys, col("record_count")),
        )

    def _headers(self, records: DataFrame) -> Headers:
        validated_df = records.withColumn(
            "keys", coalesce("keys", raise_error("A CSV row needs a JSON object"))
        )
        return headers(validated_df, self.keys, self._order)

    def _write_wide(
        self,
        records: DataFrame,
        csv_headers: Headers,
        tasks: int,
        metrics: dict,
        counter: WriteCounter,
    ) -> None:
        """Write the wide-header exports to this directory, which must be new. Each column name is a separate row."""
        widths = csv_headers.by_group.where("header IS NULL").select(
            *self.keys, "width"
        )
        wide_records = attach(records, widths, self.keys, "left_semi")
        lines = checkpoint(
            wide_csv.data_lines(
                wide_records, csv_headers.wide_columns, widths, self.keys, self._order
            )
        )
        lines, lines_per_file = self._share(
            lines, tasks, metrics["lines"], metrics["largest"]
        )
        header_df = wide_csv.header_cells(
            csv_headers.wide_columns, widths, self.keys
        ).withColumnRenamed("ordinal", "seq_no")
        header_sink = replace(self, order=None)
        header_metrics = csv_headers.by_group.observed
        header_df, _ = header_sink._share(
            header_df, tasks, header_metrics["columns"], header_metrics["widest"]
        )
        for num_segments in {route.pieces for route in metrics["routes"]}:
            for index, (predicate, separator) in enumerate(
                {"NOT is_last": ",", "is_last": "\r\n"}.items()
            ):
                writer = header_sink._writer(
                    header_df.where(predicate).where(self._pieces == num_segments),
                    col("cell"),
                    False,
                    num_segments,
                )
                writer.by_spark().option(PART_PREFIX, f"{HEADER_PARTS}{index}").text(
                    self.path, lineSep=separator
                )
            counted_df = counter.counting(
                lines.where(self._pieces == num_segments), isnotnull("line")
            )
            writer = self._writer(counted_df, col("line"), False, num_segments)
            writer.by_spark().option("maxRecordsPerFile", lines_per_file).text(
                self.path, lineSep="\r\n"
            )

    def _swap_in(self, staging: "ExportFolder", exports: DataFrame) -> None:
        """Move staged exports into place one directory at a time, as Spark does for the exports it overwrites."""
        backup = replace(self, path=f"{self.path}/_earlier/{uuid.uuid4().hex}")
        for paths in exports.select(
            *(sink.export_path() for sink in (staging, self, backup))
        ).toLocalIterator():
            replace_folder(exports.sparkSession, *paths)

    def _share(
        self, rows: DataFrame, tasks: int, total_lines: int, max_export_lines: int
    ) -> tuple[DataFrame, int]:
        """Repartition rows, preserving each export's order across partitions, and compute the line limit per file."""
        sort_columns = [*self.keys, *self._order]
        lines_per_task = max(PART_LINES, total_lines // tasks + 1)
        if self.single_file:
            partitioned_df = rows.repartition(tasks, *self.keys)
        elif self.order:
            partitioned_df = rows.repartitionByRange(tasks, *sort_columns)
        else:
            max_offset = max_export_lines // lines_per_task
            partition_offset = expr(
                f"least(coalesce(seq_no, 0) DIV {lines_per_task}, {max_offset})"
            )
            base_partition = pmod(F.hash(*self.keys), lit(tasks))
            partitioned_df = rows.repartitionById(
                tasks + max_offset, (base_partition + partition_offset).cast("int")
            )
        if self.order:
            partitioned_df = partitioned_df.dropDuplicates(sort_columns)
        lines_per_file = (
            0
            if self.single_file
            else max(PART_LINES, lines_per_task // _PARTS_PER_TASK)
        )
        return partitioned_df, lines_per_file

    def _writer(
        self, rows: DataFrame, line: Column, overwrite: bool, num_segments: int
    ) -> PartWriter:
        name_segments = {
            segment_column_name(NAME, index): folder_pieces(NAME)[index]
            for index in range(num_segments)
        }
        partition_columns = {}
        for key in self.keys:
            partition_columns |= name_segments if key == NAME else {key: col(key)}
        sort_columns = [name for name in self._order if name in rows.columns]
        sorted_df = rows.withColumns(partition_columns).sortWithinPartitions(
            *partition_columns, *sort_columns
        )
        return PartWriter(
            sorted_df.select(*partition_columns, line.alias("line")),
            self.path,
            overwrite,
        )


def task_count(spark: SparkSession, wanted: int) -> int:
    """Return ``wanted``, raised to one task per core and capped by the shuffle partition count and ``_MAX_TASKS``."""
    max_tasks = min(int(spark.conf.get("spark.sql.shuffle.partitions")), _MAX_TASKS)
    return min(max(wanted, spark.sparkContext.defaultParallelism), max_tasks)


def _route_predicate(route: Row) -> str:
    return f"route.exists = {route.exists} AND route.pieces = {route.pieces}"


@takes_names
def _csv_line(record: Column, header: Column) -> Column:
    """Format the record as a CSV row, or the header if the record is null. Includes the CR of the CRLF terminator."""
    quoted_fields = transform_values(
        json_text.fields(record), lambda _, text: quote_cell(text)
    )
    cells = let(
        quoted_fields,
        lambda cells_by_key: transform(header, lambda key: cells_by_key[key]),
    )
    row = join_cells(
        when(isnull(record), transform(header, quote_cell)).otherwise(cells)
    )
    return concat(row, lit("\r"))
