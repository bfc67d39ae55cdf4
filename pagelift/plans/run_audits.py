"""Audits of export run and retry outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from pagelift.functions.responses import failure_kind, has_failed
from pagelift.operators.sightings import POSITION_KEY
from pagelift.plans.preflight import validate_export_requests
from pagelift.sources.tables import read_page_log, read_table


def run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile requests with each run's counts of distinct ``pages``, landed ``records`` and ``files``.

    The other audits only cover runs that produced output. Here ``finding`` is ``lost`` for a valid request with no
    output, ``unrequested`` for output with no matching request, ``invalid`` for output of a request that should have
    been rejected, and null otherwise.
    """
    records = (
        read_table(spark, data_dir, "landed_records").select(*POSITION_KEY).distinct()
    )
    artifacts = (
        read_page_log(spark, data_dir)
        .selectExpr("run_id", "'pages' AS kind")
        .union(records.selectExpr("run_id", "'records'"))
        .union(
            read_table(spark, data_dir, "export_files").selectExpr("run_id", "'files'")
        )
    )
    kinds = ("pages", "records", "files")
    counts = artifacts.groupBy("run_id").agg(
        *(expr(f"count_if(kind = '{kind}') AS {kind}") for kind in kinds)
    )
    finding = """CASE WHEN verdict IS NULL THEN 'unrequested'
                      WHEN pages IS NULL THEN IF(verdict = 'ok', 'lost', NULL)
                      WHEN verdict NOT IN ('ok', 'nothing_to_fetch') THEN 'invalid' END AS finding"""
    runs = validate_export_requests(spark, data_dir).join(counts, "run_id", "full")
    return runs.selectExpr("run_id", "verdict", *kinds, finding).fillna(0)


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize retry results by failure ``kind`` and ``status``, to help tune the retry policy.

    ``retried`` counts the ``failed_pages`` that were retried, ``healed`` those that then succeeded, and
    ``healed_at_once`` those that succeeded on the first retry. ``most_attempts`` is the maximum number of retries
    that any page needed to succeed.
    """
    pages = read_page_log(spark, data_dir).where(has_failed())
    failures = pages.select("run_id", "page_no", failure_kind().alias("kind"), "status")
    retries = (
        read_table(spark, data_dir, "page_retries")
        .groupBy("run_id", "page_no")
        .agg(
            lit(True).alias("is_retried"),
            F.min(when(~has_failed(), col("attempt"))).alias("healed_at"),
        )
    )
    return (
        failures.join(retries, ["run_id", "page_no"], "left")
        .groupBy("kind", "status")
        .agg(
            expr("count(*) AS failed_pages"),
            expr("count(is_retried) AS retried"),
            expr("count(healed_at) AS healed"),
            expr("count_if(healed_at = 1) AS healed_at_once"),
            expr("max(healed_at) AS most_attempts"),
        )
    )
