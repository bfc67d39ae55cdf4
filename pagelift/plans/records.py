"""Derive headers from landed records, align them to a common schema and write one combined export per entity."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count_if, expr, isnotnull, lit

from pagelift.functions.binding import with_pushdown_barrier
from pagelift.functions.json_text import is_json
from pagelift.operators.contents import data_rows, explode_cells
from pagelift.operators.headers import collect_key_occurrences, with_ordinals
from pagelift.operators.joins import Lookup, attach
from pagelift.operators.records import align_to_columns, with_fields, with_keys
from pagelift.operators.sightings import POSITION_KEY
from pagelift.sinks.exports import ExportFolder
from pagelift.sinks.tables import publish
from pagelift.sources.files import read_csv_texts, read_lines
from pagelift.sources.tables import read_table
from pagelift.storage import output_folder, stage

CONTACT_COLUMNS = {
    **{
        key: key
        for key in ("id", "name", "email", "phone", "active", "address", "tags", "note")
    },
    "upper_id": "ID",
    "dotted_lat": "geo.lat",
}


def ordered_key_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each run's CSV header: top-level keys in first-seen order, with the position of each first occurrence."""
    records = with_keys(read_table(spark, data_dir, "landed_records"))
    header = with_ordinals(
        collect_key_occurrences(records, ["run_id"], ["page_no", "pos"]), ["run_id"]
    )
    return header.selectExpr(
        "run_id",
        "key_name",
        "ordinal",
        "first.page_no AS first_page",
        "first.pos AS first_pos",
    )


def align_records(
    spark: SparkSession,
    data_dir: str,
    entity: str = "contacts",
    columns: Mapping[str, str] = CONTACT_COLUMNS,
) -> DataFrame:
    """Project an entity's landed records onto fixed string columns. ``columns`` maps column names to JSON keys."""
    landed = read_table(spark, data_dir, "landed_records").where(
        col("entity") == entity
    )
    return align_to_columns(
        landed.select(*POSITION_KEY, "record").dropDuplicates(list(POSITION_KEY)),
        columns,
    )


def records_to_jsonl(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write all valid landed JSON as one ordered JSONL export per entity. Returns a summary of each line read back."""
    out = output_folder(spark, out_dir)
    landed = read_table(spark, data_dir, "landed_records").withColumn(
        "fits", with_pushdown_barrier(is_json("record"))
    )
    export_names = _export_by_entity(landed, out, "jsonl", single_file)
    lines = attach(
        read_lines(spark, f"{out}/exports", "name string"), export_names, ["name"]
    )
    return with_fields(lines.withColumnRenamed("line", "record")).selectExpr(
        "entity",
        "line_no",
        "record_id",
        "fields['note'] AS note",
        "get(map_keys(fields), 0) AS first_key",
        "array_size(map_keys(fields)) AS key_count",
    )


def records_to_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write all landed objects as one ordered CSV export per entity.

    Reads the exports back and returns completeness statistics for each column.
    """
    out = output_folder(spark, out_dir)
    landed = with_keys(read_table(spark, data_dir, "landed_records")).withColumn(
        "fits", isnotnull("keys")
    )
    export_names = _export_by_entity(landed, out, "csv", single_file)
    cells = explode_cells(
        data_rows(read_csv_texts(spark, f"{out}/exports", "name string")), ["name"]
    )
    column_stats = cells.groupBy("name", "col_no", "column_name").agg(
        expr("count(*) AS row_count"),
        expr("count_if(cell <> '') AS filled_cells"),
        expr("sum(length(cell)) AS total_chars"),
        expr("min(IF(cell <> '', row_no, NULL)) AS first_filled"),
        expr("max(IF(cell <> '', row_no, NULL)) AS last_filled"),
    )
    return attach(column_stats, export_names, ["name"]).select(
        "entity", *column_stats.columns[1:]
    )


def _export_by_entity(
    landed: DataFrame, out: str, out_format: str, single_file: bool
) -> Lookup:
    """Export rows where ``fits`` is true. Publish rejected rows to ``set_aside`` and record counts to ``report``.

    Counts are deduplicated by position alone, and duplicate rows are dropped in the same shuffle that sorts the
    payloads. Returns the ``name`` of each entity's export.
    """
    staged = stage(landed)
    publish(
        staged.where("NOT fits").drop("fits", "keys").distinct(), f"{out}/set_aside"
    )
    destination = {
        "name": concat("entity", lit(f".{out_format}")),
        "out_format": lit(out_format),
    }
    positions = staged.select("entity", *POSITION_KEY, "fits").distinct()
    counts = positions.groupBy("entity").agg(count_if("fits").alias("record_count"))
    exports = Lookup.of(counts.withColumns(destination))
    valid_records = staged.where("fits").withColumns(destination)
    ExportFolder(f"{out}/exports", ["name"], POSITION_KEY, single_file).write(
        valid_records, exports.rows
    )
    publish(exports.rows, f"{out}/report")
    return exports.select("entity", "name")
