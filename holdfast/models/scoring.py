"""Model scoring for batch and streaming DataFrames. Scoring requires no shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.numeric import clip, log_scale, sigmoid
from holdfast.functions.shapes import explode_records
from holdfast.models.model import LINEAR_KINDS, TREE_KINDS, ChurnModel


def align_features(rows: DataFrame) -> DataFrame:
    """Log-transform raw order counts to match models and baselines. Apply exactly once."""
    return rows.withColumn("total_orders", log_scale("total_orders"))


def prediction_columns(model: ChurnModel) -> dict[str, Column]:
    """Build the expressions for ``model_version``, ``churn_risk`` and ``probability``.

    The probability is the sigmoid of the margin for margin-only models and the predicted class
    for class-only models. Unknown model types produce null predictions.
    """
    if model.kind in LINEAR_KINDS:
        margin = sum(
            (term.scaled() * term.weight for term in model.inputs),
            F.lit(model.intercept),
        )
        prediction = margin > 0
        probability = prediction if model.kind == "class_only" else sigmoid(margin)
    elif model.kind in TREE_KINDS:
        raw_probability = tree_probability(model)
        prediction = raw_probability > 0.5
        probability = clip(raw_probability, 0.0, 1.0)
    else:
        prediction = probability = F.lit(None)
    return {
        "model_version": F.lit(model.version).cast("bigint"),
        "churn_risk": prediction.cast("int"),
        "probability": probability.cast("double"),
    }


def score_batch(rows: DataFrame, model: ChurnModel) -> DataFrame:
    """Add the model version, predicted class and probability to rows with aligned features."""
    return rows.withColumns(prediction_columns(model))


def score_with_each(rows: DataFrame, models: Sequence[ChurnModel]) -> DataFrame:
    """Score like ``score_batch``, emitting one row per input row and model in a single pass."""
    if not models:
        return score_batch(rows, ChurnModel("none", ())).limit(0)
    return rows.select(
        "*", explode_records(prediction_columns(model) for model in models)
    )


def tree_probability(
    model: ChurnModel, trees: int | None = None, depth: int | None = None
) -> Column:
    """Return the churn probability, optionally from the first ``trees`` trees up to ``depth``."""
    return model.trees.mean_share(
        [term.scaled() for term in model.inputs], trees, depth
    )
