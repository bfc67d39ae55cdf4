"""Preflight checks for export requests, run before any records are fetched."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    posexplode,
    substring,
    when,
)

from pagelift.functions import json_nodes as nodes
from pagelift.functions import json_text, requests
from pagelift.operators.joins import attach
from pagelift.sources.http import Client
from pagelift.sources.services import LiveService
from pagelift.sources.tables import read_table

# Classifies requests that got no response by their exception types. The first match takes precedence.
_ERROR_CAUSE_PATTERNS = {
    "bad_url": "MissingSchema|InvalidSchema|InvalidURL|LocationParseError",
    "malformed_credentials": "InvalidHeader|UnicodeEncodeError",
    "unknown_host": "NameResolutionError|gaierror",
    "tls": "SSL|Certificate",
    "timeout": "Timeout",
}
_MAX_DETAIL_CHARS = 500


def check_account_connections(
    spark: SparkSession,
    data_dir: str,
    client: Client = Client(timeout=10, retries=0),
    max_parallel: int = 8,
) -> DataFrame:
    """Request each account's authenticated user over HTTP, to identify failing accounts before a migration.

    When ``outcome`` is ``ok``, ``user`` holds the user's JSON. Any other outcome is the cause of the failure:
    ``missing_credentials``, ``malformed_credentials``, ``bad_url``, ``unknown_host``, ``tls``, ``timeout``,
    ``no_connection``, ``http_status`` or ``not_json``. ``detail`` then holds the exception types or the truncated body.
    Credentials never appear in the output, even if the server echoes them.
    """
    outcome = when(~col("has_credentials"), "missing_credentials")
    for cause, pattern in _ERROR_CAUSE_PATTERNS.items():
        outcome = outcome.when(isnull("status") & col("body").rlike(pattern), cause)
    outcome = (
        outcome.when(isnull("status"), "no_connection")
        .when(col("status") >= 400, "http_status")
        .when(~col("is_json"), "not_json")
        .otherwise("ok")
    )
    responses = LiveService(
        read_table(spark, data_dir, "api_accounts"), client, max_parallel
    ).check_credentials()
    is_ok = col("outcome") == "ok"
    return responses.withColumn("outcome", outcome).select(
        "account_id",
        "outcome",
        "status",
        when(is_ok, coalesce(json_text.compact("body"), "body")).alias("user"),
        when(~is_ok, substring("body", 1, _MAX_DETAIL_CHARS)).alias("detail"),
    )


def validate_export_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a ``verdict`` for each export request and, if it is ``ok``, its settings with defaults applied.

    Only the auth type is selected at the scan, so credentials never propagate downstream.
    """
    accounts = read_table(spark, data_dir, "api_accounts").select(
        "account_id", "base_url", requests.auth_kind().alias("auth")
    )
    runs = attach(
        _runs_with_endpoints(spark, data_dir), accounts, ["account_id"], "left"
    )
    verdict = coalesce(
        when(isnull("path"), "unknown_entity").when(
            ~requests.out_format().isin(*requests.FORMATS), "bad_format"
        ),
        requests.filter_problem(),
        when(isnull("auth"), "no_credentials")
        .when(requests.first_page_size() <= 0, "nothing_to_fetch")
        .otherwise("ok"),
    )
    settings = {
        "first_take": requests.first_page_size().cast("int"),
        "output_name": requests.resolve_output_path(),
        "url": requests.url(),
        "auth": col("auth"),
    }
    is_ok = col("verdict") == "ok"
    return runs.withColumn("verdict", verdict).select(
        "run_id",
        "verdict",
        *(when(is_ok, value).alias(name) for name, value in settings.items())
    )


def request_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the first request of each sendable export, returning one row per parameter value.

    POST requests send each value as JSON. GET requests repeat the parameter for each array item and omit nulls.
    """
    runs = (
        _runs_with_endpoints(spark, data_dir)
        .withColumns(
            {"method": requests.http_method(), "first_take": requests.first_page_size()}
        )
        .where("method IS NOT NULL AND first_take > 0")
        .where(isnull(requests.filter_problem()))
    )
    param_map = requests.build_request_params(lit(0), col("first_take"))
    parameters = runs.select(
        "run_id", "method", "path", explode(param_map).alias("param_name", "node")
    )
    values = when(col("method") == "GET", requests.query_values("node")).otherwise(
        array(nodes.json_of("node"))
    )
    return parameters.select(
        "*", posexplode(values).alias("item_no", "param_value")
    ).selectExpr(
        "run_id", "param_name", "item_no", "method", "path AS endpoint", "param_value"
    )


def _runs_with_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = read_table(spark, data_dir, "entity_catalog").drop("method")
    return attach(
        read_table(spark, data_dir, "export_runs"), catalog, ["entity"], "left"
    )
