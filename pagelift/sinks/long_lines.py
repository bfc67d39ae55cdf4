"""Atomically publish a JSONL export whose lines may be too long for a single value or task.

Such an export needs more than one write, so it is stored like a table (see :mod:`tables`): each version goes to a new
``commit=...`` directory, whose part files form the file when concatenated in name order. A version becomes visible
only through its success marker, which is created after all parts are written and counted. If the job stops at any
earlier point, the previous version remains the latest.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    isnotnull,
    lit,
    octet_length,
    struct,
    when,
)

from pagelift.sinks.counts import LineTotals, WriteCounter
from pagelift.sinks.exports import PART_PREFIX, task_count
from pagelift.sinks.tables import SUCCESS_MARKER_OPTION, next_commit
from pagelift.storage import checkpoint, observed, writer

PART_BYTES = 64 * 2**20


def publish_lines(fragments: DataFrame, order: Sequence[str], path: str) -> str:
    """Publish ``fragments`` as the export at ``path``, and return the new ``tables.published_folder``.

    The ``order`` columns identify and sort the lines, and ``fragment`` is the zero-based index within a line. Each
    ``text`` must have no line breaks and end between two JSON tokens. Empty input produces an empty file.
    """
    sort_columns = [*order, "fragment"]
    checkpointed_df, metrics = observed(
        checkpoint,
        fragments.select(*sort_columns, "text"),
        fragments=count("*"),
        is_cut=F.max("fragment") > 0,
        first=F.min(struct(*order)),
        size=F.sum(octet_length("text")),
    )
    spark = fragments.sparkSession
    counter = WriteCounter()
    partitioned_df = checkpointed_df.repartitionByRange(
        task_count(spark, (metrics["size"] or 0) // PART_BYTES), *sort_columns
    )
    sorted_df = counter.counting(
        partitioned_df, isnotnull("text")
    ).sortWithinPartitions(*sort_columns)

    with next_commit(spark, path) as commit_dir:
        if metrics["is_cut"]:
            # Spark requires a separator after each row, so use a space and put the final LF in a part that sorts last.
            is_first_line = struct(*order) == struct(*map(lit, metrics["first"])).cast(
                checkpointed_df.select(*order).schema
            )
            line_break = when((col("fragment") == 0) & ~is_first_line, "\n")
            _writer_without_success_marker(
                sorted_df.select(concat_ws("", line_break, "text"))
            ).text(commit_dir, lineSep=" ")
            trailer_df = spark.range(1, numPartitions=1).select(lit(""))
            _writer_without_success_marker(trailer_df).option(
                PART_PREFIX, "part-end"
            ).text(commit_dir, lineSep="\n")
        else:
            _writer_without_success_marker(sorted_df.select("text")).text(
                commit_dir, lineSep="\n"
            )
        counter.confirm(LineTotals(metrics["fragments"]))
    return commit_dir


def _writer_without_success_marker(rows: DataFrame) -> DataFrameWriter:
    return writer(rows).mode("append").option(SUCCESS_MARKER_OPTION, False)
