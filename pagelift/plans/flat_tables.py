"""Flatten each entity's nested records into parent and child tables, for tools that do not support nested types."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    desc,
    explode,
    explode_outer,
    lit,
    ltrim,
    map_keys,
    regexp_replace,
    rtrim,
    sha2,
    size,
    struct,
    substring,
    to_json,
    when,
)

from pagelift.functions import json_text
from pagelift.functions.binding import with_pushdown_barrier
from pagelift.operators.headers import with_column_names
from pagelift.operators.joins import attach
from pagelift.operators.sightings import (
    RECORD_KEY,
    get_quarantined_rows,
    reduce_to_current,
)
from pagelift.operators.unnesting import unnest_records
from pagelift.sinks.counts import LineTotals, WriteCounter, line_totals
from pagelift.sinks.tables import publish, read_published
from pagelift.sources.tables import read_table
from pagelift.storage import checkpoint, observed, output_folder, stage, writer

_TABLE_KEY = ("entity", "table_path")
_LINK_COLUMNS = ("account_id", "record_id", "row_path", "parent_path")


def unnest_into_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write current records as one flat table per entity and ``table_path`` (see :mod:`operators.unnesting`).

    Each table is a directory of JSON Lines with one key per ``column_path``, so a single job can write any number of
    tables and columns. A row's ``parent_path`` references its parent's ``row_path`` within the same account and record.
    The ``catalog`` has one row per column (or one row for a table with no columns), including ``parent_table``,
    ``row_count`` and ``path``. It is published last, which atomically replaces all tables from the previous load.
    Landed rows that are not JSON objects or have no id are published to ``quarantine``.

    Returns one row per cell. A table row with no cells appears once, with an empty ``column_path`` and a null ``cell``.
    """
    out = output_folder(spark, out_dir)
    deduplicated = stage(
        reduce_to_current(read_table(spark, data_dir, "landed_records"))
    )
    publish(get_quarantined_rows(deduplicated), f"{out}/quarantine")
    rows = stage(
        unnest_records(
            deduplicated.where("problem IS NULL").select(*RECORD_KEY, "record")
        )
    )

    load_dir = f"{out}/tables/load-{uuid.uuid4().hex[:12]}"
    counter = WriteCounter(_TABLE_KEY)
    row_counts = rows.groupBy(*_TABLE_KEY, "parent_table").agg(
        count("*").alias("row_count")
    )
    tables, expected_totals = observed(
        checkpoint, row_counts, **line_totals(_TABLE_KEY, col("row_count"))
    )
    # Rebalance to coalesce small tables and split large ones, avoiding both small files and skewed tasks.
    rebalanced = counter.counting(rows.hint("rebalance", *_TABLE_KEY), lit(True))
    writer(
        rebalanced.select(_table_name().alias("table"), _to_json_line())
    ).partitionBy("table").text(load_dir)
    counter.confirm(LineTotals(**expected_totals))

    column_paths = rows.select(
        *_TABLE_KEY, explode(map_keys("cells")).alias("key_name")
    ).distinct()
    columns = with_column_names(
        column_paths, _TABLE_KEY, [desc("key_name")], reserved=_LINK_COLUMNS
    )
    tables_without_columns = tables.join(
        columns.select(*_TABLE_KEY).distinct(), list(_TABLE_KEY), "left_anti"
    )
    catalog = attach(columns, tables, _TABLE_KEY).unionByName(
        tables_without_columns, allowMissingColumns=True
    )
    path = concat(lit(f"{load_dir}/table="), _table_name()).alias("path")
    catalog_rows = catalog.select(
        *tables.columns, col("key_name").alias("column_path"), "column_name", path
    )
    publish(catalog_rows, f"{out}/catalog")

    cells = rows.select(
        *RECORD_KEY, "table_path", "row_path", "parent_path", explode_outer("cells")
    )
    return cells.selectExpr(
        "* EXCEPT (key, value)", "coalesce(key, '') AS column_path", "value AS cell"
    )


def open_flat_table(
    spark: SparkSession, out_dir: str, entity: str, table_path: str = ""
) -> DataFrame:
    """Read one table from the last complete load, using the catalog's sanitized names for its string columns."""
    catalog = read_published(spark, f"{out_dir}/catalog")
    catalog_rows = catalog.where(
        (col("entity") == entity) & (col("table_path") == table_path)
    ).collect()
    if not catalog_rows:
        raise ValueError(f"{entity} has no table {table_path!r}")
    names = dict(
        sorted(
            (row.column_path, row.column_name)
            for row in catalog_rows
            if row.column_name
        )
    )
    parsed = spark.read.text(catalog_rows[0].path).select(
        with_pushdown_barrier(json_text.pick("value", (*_LINK_COLUMNS, *names))).alias(
            "texts"
        )
    )
    table = parsed.select(
        *(
            col("texts")[i].alias(name)
            for i, name in enumerate([*_LINK_COLUMNS, *names.values()])
        )
    )
    return table.withColumn("account_id", col("account_id").cast("bigint"))


def _table_name() -> Column:
    """Build a table's directory name from a readable prefix and a hash that keeps it unique for arbitrary keys."""
    prefix = substring(
        regexp_replace(concat(*_TABLE_KEY, lit("/")), "[^A-Za-z0-9]+", "_"), 1, 80
    )
    return concat(prefix, substring(sha2(to_json(array(*_TABLE_KEY)), 256), 1, 32))


def _to_json_line() -> Column:
    """Serialize a row as JSON. Column paths are empty or start with a slash, so none collides with a link column."""
    links_json = to_json(struct(*_LINK_COLUMNS), {"ignoreNullFields": "false"})
    merged_json = concat(
        rtrim(links_json, lit("}")), lit(","), ltrim(to_json("cells"), lit("{"))
    )
    return when(size("cells") > 0, merged_json).otherwise(links_json)
