"""Linear regression of response latency on page size and offset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull

from pagelift.functions.responses import has_failed
from pagelift.operators.joins import attach
from pagelift.sources.tables import read_page_log
from pagelift.storage import checkpoint

MIN_PAGES = 10
_COEFFICIENTS = ("base_ms", "ms_per_take", "ms_per_skip")


def learn_page_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ``elapsed_ms = base_ms + ms_per_take * take + ms_per_skip * skip`` per entity, by least squares.

    The closed-form solution uses covariances, so one aggregation fits all entities. Coefficients and ``rmse_ms`` are
    null if an entity has fewer than ``MIN_PAGES`` successful pages, or if its (take, skip) points are collinear.
    """
    valid_df = read_page_log(spark, data_dir).where(
        ~has_failed() & isnotnull("elapsed_ms")
    )
    points_df = checkpoint(
        valid_df.selectExpr("entity", "take AS t", "skip AS s", "elapsed_ms AS y")
    )
    moments_df = points_df.groupBy("entity").agg(
        *(expr(f"avg({a}) AS mean_{a}") for a in "tsy"),
        *(
            expr(f"covar_pop({a}, {b}) AS {a}{b}")
            for a, b in ("tt", "ts", "ss", "ty", "sy")
        ),
        expr("min(struct(t, s)) AS low"),
        expr("max(struct(t, s)) AS high"),
    )
    slopes_df = moments_df.selectExpr(
        "*",
        "try_divide(ss * ty - ts * sy, tt * ss - ts * ts) AS ms_per_take",
        "try_divide(tt * sy - ts * ty, tt * ss - ts * ts) AS ms_per_skip",
    )
    coefficients_df = slopes_df.withColumn(
        "base_ms", expr("mean_y - ms_per_take * mean_t - ms_per_skip * mean_s")
    )

    # Floating point cannot distinguish a singular fit from a nearly singular one, so test collinearity with integers.
    is_noncollinear = (
        "cast(bigint(t) - low.t AS decimal(11)) * (cast(high.s AS decimal(20)) - low.s)"
        " <> cast(bigint(high.t) - low.t AS decimal(11)) * (cast(s AS decimal(20)) - low.s)"
    )
    fit_stats_df = (
        attach(
            points_df,
            coefficients_df.select("entity", "low", "high", *_COEFFICIENTS),
            ["entity"],
        )
        .groupBy("entity", *_COEFFICIENTS)
        .agg(
            expr("count(*) AS pages"),
            expr(f"bool_or({is_noncollinear}) AS is_unique"),
            expr(
                "sqrt(avg(pow(y - base_ms - ms_per_take * t - ms_per_skip * s, 2))) AS rmse_ms"
            ),
        )
    )
    is_valid_fit = f"is_unique AND pages >= {MIN_PAGES}"
    result_exprs = (
        f"IF({is_valid_fit}, {name}, NULL) AS {name}"
        for name in (*_COEFFICIENTS, "rmse_ms")
    )
    return fit_stats_df.selectExpr("entity", "pages", *result_exprs)
