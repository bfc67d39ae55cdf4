"""Predict request failures, so that large exports can be planned for lower-risk hours and page sizes."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pagelift.functions.responses import has_failed
from pagelift.models import classifier
from pagelift.sources.tables import read_page_log
from pagelift.storage import output_folder

# Use only values known before a request is sent. Strings are hashed as categories, so unseen entities can be scored.
_FEATURES = {
    "entity_name": "entity",
    "hour_of_day": "string(hour(fetched_at))",
    "log_take": "log1p(greatest(take, 0))",
    "log_skip": "double(floor(log1p(greatest(skip, 0))))",
}
_REG_PARAM = 0.02


def learn_page_failure_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut_off: date = date(2026, 3, 10),
) -> DataFrame:
    """Train on pages fetched before ``cut_off``, save the ``model`` and return the ``risk`` of each later page."""
    pages_df = read_page_log(spark, data_dir).withColumn("has_failed", has_failed())
    is_training = col("fetched_at").cast("date") < lit(str(cut_off)).cast("date")
    model = train_failure_risk(pages_df.where(is_training))
    model = classifier.save_model(
        spark, model, f"{output_folder(spark, out_dir)}/model"
    )
    return score_requests(model, pages_df.where(~is_training)).select(
        "run_id", "page_no", "has_failed", "risk"
    )


def train_failure_risk(pages_df: DataFrame) -> PipelineModel:
    """Train a ``has_failed`` classifier on ``entity``, ``take``, ``skip`` and the hour of ``fetched_at``."""
    encoder = FeatureHasher(
        inputCols=list(_FEATURES), outputCol="features", numFeatures=2**12
    )
    train_df = _with_features(pages_df).withColumnRenamed("has_failed", "label")
    return classifier.train(train_df, list(_FEATURES), encoder, _REG_PARAM)


def score_requests(model: PipelineModel, requests_df: DataFrame) -> DataFrame:
    """Add the failure probability as ``risk`` to past or planned requests."""
    return classifier.predict(model, _with_features(requests_df), "risk").drop(
        *_FEATURES
    )


def _with_features(requests_df: DataFrame) -> DataFrame:
    return requests_df.withColumns(
        {name: F.expr(expr) for name, expr in _FEATURES.items()}
    )
