"""A small, reproducible binary classifier that is saved as a standard Spark ML model."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from pagelift.storage import checkpoint, find_files, observed

# Gradients are summed in nondeterministic order, which affects only the low-order bits of a probability.
_DECIMALS = 6


def train(
    train_df: DataFrame,
    input_cols: Sequence[str],
    encoder: Transformer,
    reg_param: float,
) -> PipelineModel:
    """Fit a logistic regression to the boolean ``label``; ``encoder`` turns ``input_cols`` into ``features``.

    Duplicate examples are first aggregated into one weighted row, so the optimizer's many iterations scan far fewer
    rows. Unless both classes are present, the model predicts a constant: the fraction of positive labels.
    """
    weighted_df = train_df.groupBy(*input_cols, expr("double(label) AS label")).agg(
        expr("double(count(*)) AS weight")
    )
    weighted_df, label_range = observed(
        checkpoint, weighted_df, lowest=F.min("label"), highest=F.max("label")
    )
    if label_range["lowest"] == label_range["highest"]:
        constant_sql = (
            f"SELECT *, double({label_range['highest'] or 0}) AS chance FROM __THIS__"
        )
        return PipelineModel([SQLTransformer(statement=constant_sql)])
    regression = LogisticRegression(weightCol="weight", regParam=reg_param, tol=1e-5)
    return PipelineModel([encoder, regression.fit(encoder.transform(weighted_df))])


def predict(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add the predicted probability of the positive class as ``output_col``."""
    scored_df = model.transform(df)
    probability = (
        vector_to_array(col("probability"))[1]
        if "probability" in scored_df.columns
        else col("chance")
    )
    return scored_df.select(
        *df.columns, F.round(probability, _DECIMALS).alias(output_col)
    )


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> PipelineModel:
    """Save the model as the next version under ``path`` and return the reloaded copy. Earlier versions are kept.

    Score with the returned model: a freshly trained one serializes its training summary, and with it the Spark
    session, into every task.
    """
    versions = [
        int(version_dir.rpartition("-")[2])
        for version_dir in find_files(spark, path, "version-*")
    ]
    version_dir = f"{path}/version-{max(versions, default=0) + 1:06d}"
    model.save(version_dir)
    return PipelineModel.load(version_dir)


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest model version under ``path``."""
    versions = find_files(spark, path, "version-*")
    if not versions:
        raise FileNotFoundError(f"No model has been saved at {path}")
    return PipelineModel.load(versions[-1])
