"""Load schemaless records into typed SQL tables using schema inference."""

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from itertools import groupby
from operator import attrgetter

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    count,
    element_at,
    explode,
    expr,
    inline,
    isnull,
    lit,
    when,
)

from pagelift.functions import json_text, scalars
from pagelift.functions.folders import build_partition_path
from pagelift.operators.headers import with_column_names
from pagelift.operators.joins import Lookup, attach
from pagelift.operators.sightings import (
    RECORD_KEY,
    get_quarantined_rows,
    reduce_to_current,
)
from pagelift.sinks.tables import publish, read_published
from pagelift.sources.tables import read_table
from pagelift.storage import empty_dataframe, output_folder, stage, writer

#: Candidate column types, in order of preference. A value matches a type if it converts successfully.
TYPE_CONVERTERS = {
    "boolean": scalars.to_boolean,
    "bigint": scalars.to_plain_bigint,
    "double": scalars.to_exact_double,
    "date": scalars.to_date,
    "timestamp_ntz": scalars.to_utc,
}
MIN_FIT_PERCENT = 90
# The schemas must fit in driver memory. Exceeding this limit fails the load before any table is written.
MAX_COLUMNS = 100_000

_MAX_CONCURRENT_TABLES = 8
_ROW_KEY = ("account_id", "record_id")
_COLUMN_KEY = ("entity", "key_name")
_COLUMN_STATS_SCHEMA = "entity string, path string, row_count bigint, column_name string, column_type string, filled_cells bigint"


def load_warehouse_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each entity's current versions as a typed table with a column per top-level key. Return column metadata.

    Each column gets the type that matches the most non-null values, provided at least :data:`MIN_FIT_PERCENT` percent
    match, and falls back to string otherwise. Values that fail conversion are stored as null and published in
    ``rescued``, so no data is lost. Rows that are not JSON objects or have no id are published as ``quarantine``.
    The reported types and counts are read back from the written tables.

    The ``catalog`` records each table's ``path`` and is published last, so it atomically replaces all tables of an
    earlier load. :func:`open_warehouse` uses it to locate the tables.
    """
    output_root = output_folder(spark, out_dir)
    deduplicated = stage(
        reduce_to_current(read_table(spark, data_dir, "landed_records"))
    )
    parsed = deduplicated.where("problem IS NULL").select(
        *RECORD_KEY, json_text.fields("record").alias("fields")
    )
    current = publish(parsed, output_folder(spark), ["entity"])
    cells = current.select(*RECORD_KEY, explode("fields").alias("key_name", "text"))
    columns = Lookup.of(_plan_columns(cells), columns=count("*"))
    if columns.observed["columns"] > MAX_COLUMNS:
        raise ValueError(
            f"The records have {columns.observed['columns']} keys, and a load takes {MAX_COLUMNS}."
        )

    path = concat(
        lit(f"{output_root}/tables/load-{uuid.uuid4().hex[:12]}/"),
        build_partition_path("entity", col("entity")),
    )
    column_specs = sorted(
        columns.rows.withColumn("path", path).collect(),
        key=attrgetter("entity", "column_name"),
    )
    with ThreadPoolExecutor(_MAX_CONCURRENT_TABLES) as pool:
        specs_by_entity = [
            list(group) for _, group in groupby(column_specs, attrgetter("entity"))
        ]
        stats_by_table = pool.map(partial(_load_table, current), specs_by_entity)
        column_stats = reduce(
            DataFrame.unionByName,
            stats_by_table,
            empty_dataframe(spark, _COLUMN_STATS_SCHEMA),
        )

    publish(get_quarantined_rows(deduplicated), f"{output_root}/quarantine")
    rescued_counts = (
        publish(_find_type_mismatches(cells, columns), f"{output_root}/rescued")
        .groupBy(*_COLUMN_KEY)
        .count()
    )
    catalog = (
        column_stats.join(columns.rows.drop("column_type"), ["entity", "column_name"])
        .join(rescued_counts, list(_COLUMN_KEY), "left")
        .withColumn("rescued_cells", expr("coalesce(count, 0)"))
        .select(
            *_COLUMN_KEY,
            "column_name",
            "column_type",
            "row_count",
            "filled_cells",
            "rescued_cells",
            "path",
        )
    )
    return publish(catalog, f"{output_root}/catalog").drop("path")


def open_warehouse(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """Return the tables from the latest completed load, keyed by entity."""
    tables = (
        read_published(spark, f"{out_dir}/catalog").select("entity", "path").distinct()
    )
    return {entity: spark.read.parquet(path) for entity, path in tables.collect()}


def _plan_columns(cells: DataFrame) -> DataFrame:
    """Infer each key's ``column_name`` and ``column_type``. Keys that are already normalized keep their names."""
    match_counts = array(
        *(count(convert(col("text"))) for convert in TYPE_CONVERTERS.values())
    )
    type_stats = cells.groupBy(*_COLUMN_KEY).agg(
        match_counts.alias("fits"), count("text").alias("texts")
    )
    max_matches = array_max("fits")
    best_type = element_at(
        lit(list(TYPE_CONVERTERS)), array_position("fits", max_matches).cast("int")
    )
    column_type = when(
        (max_matches > 0) & (100 * max_matches >= MIN_FIT_PERCENT * col("texts")),
        best_type,
    ).otherwise("string")
    name_priority = [col("key_name") != col("base_name"), col("key_name")]
    named_columns = with_column_names(
        type_stats, ["entity"], name_priority, reserved=_ROW_KEY
    )
    return named_columns.select(
        *_COLUMN_KEY, "column_name", column_type.alias("column_type")
    )


def _load_table(current: DataFrame, columns: list[Row]) -> DataFrame:
    """Write one entity's table with the given ``columns``, then read it back and return per-column statistics."""
    entity = columns[0].entity
    path = columns[0].path
    converters = scalars.CONVERTERS | TYPE_CONVERTERS
    typed_columns = (
        converters[column.column_type](col("fields")[column.key_name]).alias(
            column.column_name
        )
        for column in columns
    )
    writer(
        current.where(col("entity") == entity).select(*_ROW_KEY, *typed_columns)
    ).parquet(path)

    table = current.sparkSession.read.parquet(path)
    stats_sql = ", ".join(
        f"struct('{name}', '{sql_type}', count(`{name}`))"
        for name, sql_type in table.dtypes
    )
    return table.selectExpr(
        "count(*) AS row_count", f"array({stats_sql}) AS measures"
    ).select(
        lit(entity).alias("entity"),
        lit(path).alias("path"),
        "row_count",
        inline("measures").alias("column_name", "column_type", "filled_cells"),
    )


def _find_type_mismatches(cells: DataFrame, columns: Lookup) -> DataFrame:
    """Return the cells whose ``text`` cannot be converted to their ``column_type``."""
    typed_columns = columns.where("column_type <> 'string'").select(
        *_COLUMN_KEY, "column_type"
    )
    mismatch_checks = (
        when(col("column_type") == name, isnull(convert(col("text"))))
        for name, convert in TYPE_CONVERTERS.items()
    )
    typed_cells = attach(cells.where("text IS NOT NULL"), typed_columns, _COLUMN_KEY)
    return typed_cells.where(coalesce(*mismatch_checks)).select(
        *RECORD_KEY, "key_name", "column_type", "text"
    )
