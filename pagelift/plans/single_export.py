"""Ad hoc export of one entity for one account, directly from the API."""

import json
import posixpath
from collections.abc import Mapping
from typing import Any, NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, lit

from pagelift.functions.requests import DEFAULT_FORMAT, DEFAULT_TAKE, FORMATS
from pagelift.operators.landing import land_collection
from pagelift.operators.walk import extract_kept_elements
from pagelift.sinks.exports import ExportFolder
from pagelift.sinks.plain_files import merge_part_files
from pagelift.storage import output_folder, qualify_path


class Exported(NamedTuple):
    """Result of an export. ``path`` is the file for a single-file export, otherwise the directory of part files."""

    record_count: int
    path: str


def export_entity(
    spark: SparkSession,
    entity: str,
    base_url: str,
    out_dir: str | None = None,
    *,
    take: int = DEFAULT_TAKE,
    max_records: int | None = None,
    out_format: str = DEFAULT_FORMAT,
    output_path: str | None = None,
    filters: Mapping[str, Any] | None = None,
    single_file: bool = False,
    landing_dir: str | None = None,
    **source_options: Any,
) -> Exported:
    """Export an entity and return the record count and output path. ``source_options`` are passed to ``paged_json``.

    ``output_path`` defaults to ``<entity>.<format>``. Without ``out_dir``, the export is a single file at that path.
    With ``out_dir`` and ``single_file``, the file is written under ``out_dir``. Otherwise the export is a directory of
    part files, ``name=<output_path>`` under ``out_dir``, which avoids a single-task merge for large exports.

    Raises ``ApiError`` if a required page fails, leaving any previous export unchanged. Pass the ``landing_dir`` of a
    failed or interrupted run to fetch only the missing pages.
    """
    if out_format not in FORMATS:
        raise ValueError(
            f"Unknown format {out_format!r}; choose from {', '.join(FORMATS)}"
        )
    paging_options = {
        "take": take,
        "max_records": max_records,
        "params": json.dumps(filters),
    }
    landing = land_collection(
        spark,
        landing_dir,
        base_url=base_url,
        entity=entity,
        **paging_options,
        **source_options,
    )
    if out_format == "csv" and not landing.is_tabular:
        raise ValueError(
            f"{entity} has elements that are no JSON objects, which CSV cannot hold"
        )

    output_name = str(output_path or f"{entity}.{out_format}")
    is_single_file = single_file or out_dir is None
    export_columns = {"name": lit(output_name), "out_format": lit(out_format)}
    write_stats = ExportFolder(
        qualify_path(spark, output_folder(spark)) if is_single_file else str(out_dir),
        ["name"],
    ).write(
        extract_kept_elements(landing.pages).withColumns(export_columns),
        spark.range(1).withColumns(
            {**export_columns, "record_count": lit(landing.record_count)}
        ),
    )
    if not is_single_file:
        return Exported(landing.record_count, write_stats.first().path)

    target_path = qualify_path(spark, posixpath.join(out_dir or "", output_name))
    folder, file_name = posixpath.split(target_path)
    parts = write_stats.select(
        lit(file_name).alias("file_path"), col("path").alias("parts")
    )
    if merge_part_files(parts, folder, tasks=1).first().sha256 is None:
        raise OSError(f"{target_path} cannot be written as a file")
    return Exported(landing.record_count, target_path.removeprefix("file:"))
