"""Input table schemas and readers. Each table is a ``<name>.parquet`` file or directory in the data directory."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "entity_catalog": "entity string, method string, path string, pagination string, default_body string",
    "api_accounts": "account_id bigint, base_url string, api_key string, token string",
    "export_runs": (
        "run_id bigint, account_id bigint, entity string, take int, max_records bigint, out_format string,"
        " output_path string, filter_json string, started_at timestamp_ntz"
    ),
    "api_exchanges": "account_id bigint, method string, endpoint string, request string, status int, body string",
    "api_pages": (
        "run_id bigint, account_id bigint, entity string, page_no bigint, skip bigint, take int, url string,"
        " status int, is_json boolean, body string, elapsed_ms int, fetched_at timestamp_ntz, landed_at timestamp_ntz"
    ),
    "page_retries": (
        "run_id bigint, page_no bigint, attempt int, skip bigint, take int, status int, is_json boolean,"
        " body string, fetched_at timestamp_ntz"
    ),
    "landed_records": (
        "run_id bigint, account_id bigint, entity string, page_no bigint, pos int, record string,"
        " fetched_at timestamp_ntz"
    ),
    "export_files": "run_id bigint, file_name string, out_format string, content string, written_at timestamp_ntz",
    "target_records": "account_id bigint, entity string, record_id string, record string, loaded_at timestamp_ntz",
    "contact_pairs": "pair_id bigint, account_id bigint, left_id string, right_id string, same_person boolean",
}

# Deduplication keys for the tables that are parsed immediately after the scan.
ROW_KEYS = {
    "api_pages": ("run_id", "page_no"),
    "page_retries": ("run_id", "page_no", "attempt"),
    "landed_records": ("run_id", "page_no", "pos"),
    "export_files": ("run_id",),
    "target_records": ("account_id", "entity", "record_id"),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as stored, including duplicates."""
    df = _scan(spark, data_dir, name)
    return _repartition_if_small(df, name) if _is_too_small_to_split(df, name) else df


def read_distinct(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a deduplicated table. Duplicates are combined before the shuffle, and column pruning still applies."""
    return read_table(spark, data_dir, name).dropDuplicates(list(ROW_KEYS[name]))


def read_page_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read distinct landed pages without ``body`` and ``url``. Filters on the result are pushed down to the scan."""
    return _scan(spark, data_dir, "api_pages").drop("body", "url").distinct()


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream."""
    # By default Spark ignores files a week older than the newest one, but late data must never be dropped.
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob so that the path can match either a single file or a directory.
    df = reader.parquet(f"{data_dir}/{{{name}}}.parquet")
    return (
        _repartition_if_small(df, name)
        if _is_too_small_to_split(_scan(spark, data_dir, name), name)
        else df
    )


def _scan(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def _is_too_small_to_split(rows: DataFrame, name: str) -> bool:
    return (
        name in ROW_KEYS
        and rows.rdd.getNumPartitions()
        < rows.sparkSession.sparkContext.defaultParallelism / 2
    )


def _repartition_if_small(rows: DataFrame, name: str) -> DataFrame:
    """Repartition a small table across all cores, since parsing its JSON costs far more than the shuffle."""
    return rows.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, *ROW_KEYS[name]
    )
