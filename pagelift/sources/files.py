"""Read JSONL and CSV exports with their line and row numbers. A leading byte order mark is dropped.

If ``key_schema`` (such as ``"account_id bigint"``) is given, each export consists of part files in ``key=value``
partition directories. Otherwise, every file under the directory is an export, keyed by its path in the ``file`` column.

Small files, which normally include the parts written by ``sinks.exports``, are read whole without shuffling their text.
Large files are read in Spark's regular input splits, so one huge file is spread across many tasks. Compressed files
use the same reader, since their size on disk says little about their contents. Both methods return the same rows.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, first, lit
from pyspark.sql.types import StructType

from pagelift.functions.folders import parse_partition_value
from pagelift.operators.contents import content_lines, content_texts
from pagelift.operators.joins import Lookup, attach
from pagelift.operators.splits import split_lines, split_texts
from pagelift.sinks.exports import HEADER_PARTS
from pagelift.storage import empty_dataframe, find_files, has_content, has_files

WHOLE_FILE_BYTES = 32 * 2**20

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp_ltz, length bigint, content binary"
)
# File extensions that Spark's text reader decompresses automatically.
_IS_COMPRESSED = (
    r"_metadata.file_name RLIKE '(?i)[.](bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$'"
)
_LINE_COLUMNS = (
    "struct(_metadata.file_name AS name, _metadata.file_block_start AS start,"
    f" IF({_IS_COMPRESSED}, NULL, _metadata.file_size) AS size) AS split",
    "monotonically_increasing_id() AS read_order",
    "line",
)
_HEADER_LINE_COLUMNS = (
    "struct(part AS name, 0L AS start, bigint(octet_length(content)) AS size) AS split",
    r"posexplode(split(left(content, length(content) - 1), '\n')) AS (read_order, line)",
)
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_Parser = Callable[[DataFrame, Sequence[str]], DataFrame]


def read_lines(
    spark: SparkSession, path: str, key_schema: str | None = None
) -> DataFrame:
    """Read one row per line, with the export's keys, a zero-based ``line_no`` and the ``line``."""
    return _read(spark, str(path), key_schema, "line_no", content_lines, split_lines)


def read_csv_texts(
    spark: SparkSession, path: str, key_schema: str | None = None
) -> DataFrame:
    """Read raw CSV rows: export keys, ``header`` cells, ``row_no`` (-1 for the header) and ``row`` without terminator.

    A row with an unclosed quote consumes the rest of its file. In a large file, such a row is returned line by line,
    numbered by ``piece``, which is otherwise null. ``operators.contents`` parses the rows into cells.
    """
    return _read(spark, str(path), key_schema, "row_no", content_texts, split_texts)


def find_hidden_files(spark: SparkSession, folder: str) -> list[str]:
    """List the paths under ``folder`` that Spark skips for a leading ``_`` or ``.``, excluding known metadata files."""
    hidden_paths, glob_prefix = [], ""
    while has_files(spark, folder, f"{glob_prefix}*"):
        hidden_paths += find_files(spark, folder, f"{glob_prefix}[_.]*")
        glob_prefix += "[!_.]*/"
    return [
        path
        for path in hidden_paths
        if not path.endswith(("/_SUCCESS", "/_destinations", ".crc"))
    ]


def _read(
    spark: SparkSession,
    path: str,
    key_schema: str | None,
    number: str,
    whole: _Parser,
    in_splits: _Parser,
) -> DataFrame:
    if key_schema and not has_content(spark, path):
        return whole(
            empty_dataframe(spark, f"{key_schema}, content string"),
            StructType.fromDDL(key_schema).names,
        )
    file_path = col("_metadata.file_path")
    key_fields = StructType.fromDDL(key_schema) if key_schema else []
    key_columns = {
        key.name: parse_partition_value(key.name, file_path).cast(key.dataType)
        for key in key_fields
    }
    keys = list(key_columns := key_columns or {"file": file_path})

    def scan(file_format: str, schema: str) -> DataFrame:
        with _limit_listing_parallelism(spark):
            rows = (
                spark.read.format(file_format)
                .options(lineSep="\n", recursiveFileLookup=True)
                .schema(schema)
                .load(path)
            )
        return rows.withColumns({**key_columns, "is_large": expr(is_large_sql)})

    is_large_sql = f"_metadata.file_size > {WHOLE_FILE_BYTES} OR {_IS_COMPRESSED}"
    files = scan("binaryFile", _BINARY_FILE_SCHEMA)
    files = files.selectExpr(
        *keys, "is_large", "_metadata.file_name AS part", "string(content)"
    )
    exports = files.groupBy(*keys).agg(
        count("*").alias("parts"),
        bool_or("is_large").alias("is_large"),
        bool_or(col("part").startswith(HEADER_PARTS)).alias("is_wide"),
    )
    has_multiple_parts, has_large_files, has_wide_headers = exports.selectExpr(
        "max(parts) > 1", "max(is_large)", "max(is_wide)"
    ).first()
    if has_wide_headers:
        merged_headers = _merge_header_parts(files, keys)
        files = files.where(~col("part").startswith(HEADER_PARTS)).unionByName(
            merged_headers
        )

    def parse_whole_files(df: DataFrame) -> DataFrame:
        return (
            _number_across_parts(whole(df, [*keys, "part"]), keys, number)
            if has_multiple_parts
            else whole(df, keys)
        )

    if not has_large_files:
        return parse_whole_files(files)
    small_files = files.where("NOT is_large")
    lines = scan("text", "line string")
    if has_multiple_parts:
        large_exports = Lookup.of(exports.where("is_large").select(*keys))
        small_files = attach(small_files, large_exports, keys, "left_anti")
        lines = lines.selectExpr(*keys, *_LINE_COLUMNS)
        if has_wide_headers:
            header_lines = merged_headers.selectExpr(*keys, *_HEADER_LINE_COLUMNS)
            lines = lines.where(
                ~col("split.name").startswith(HEADER_PARTS)
            ).unionByName(header_lines)
        lines = attach(lines, large_exports, keys, "left_semi")
    else:
        lines = lines.where("is_large").selectExpr(*keys, *_LINE_COLUMNS)
    return parse_whole_files(small_files).unionByName(in_splits(lines, keys))


def _merge_header_parts(files: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Concatenate the part files of each wide header, since a row is read as a single value."""
    content = expr(
        "array_join(sort_array(collect_list(struct(part, content))).content, '') AS content"
    )
    header_parts = files.where(col("part").startswith(HEADER_PARTS))
    return header_parts.groupBy(*keys).agg(
        content, F.min("part").alias("part"), lit(False).alias("is_large")
    )


def _number_across_parts(
    rows: DataFrame, keys: Sequence[str], number: str
) -> DataFrame:
    """Number rows consecutively across an export's part files, and apply the first part's header, if any, to all."""
    header_columns = [name for name in rows.columns if name == "header"]
    part_counts = rows.groupBy(*keys, "part", *header_columns).count()
    part_window = Window.partitionBy(*keys).orderBy("part")
    part_offsets = part_counts.select(
        *keys,
        "part",
        (F.sum("count").over(part_window) - col("count")).alias("start"),
        *(first(name).over(part_window).alias(name) for name in header_columns),
    )
    joined_df = attach(rows.drop(*header_columns), part_offsets, [*keys, "part"])
    return joined_df.withColumn(number, col("start") + col(number)).select(
        *rows.drop("part").columns
    )


@contextmanager
def _limit_listing_parallelism(spark: SparkSession) -> Iterator[None]:
    """Cap listing tasks unless configured. The default task per directory costs more than reading a small export."""
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is not None:
        yield
        return
    spark.conf.set(_LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(_LISTING_PARALLELISM_KEY)
