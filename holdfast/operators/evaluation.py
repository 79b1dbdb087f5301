"""Model evaluation metrics. Churn is the positive class throughout."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.operators.labels import filter_status
from holdfast.operators.lookup import lookup_join
from holdfast.operators.ranking import dedup_by_key
from holdfast.settings import CHURN_DAYS, KEY, LABEL

# The (predicted, actual) classes for each cell of the confusion matrix.
_OUTCOMES = {
    "true_positives": (1, 1),
    "false_positives": (1, 0),
    "false_negatives": (0, 1),
    "true_negatives": (0, 0),
}


def count_where(condition: str, weight: str = "1") -> Column:
    """Return an aggregate that counts rows matching a SQL condition, weighted by ``weight``."""
    return F.expr(f"coalesce(sum(IF({condition}, {weight}, 0)), 0)")


def accuracy(prediction: str = "churn_risk", weight: str = "1") -> Column:
    """Return an aggregate for the fraction of rows predicted correctly."""
    return F.try_divide(
        count_where(f"{prediction} = {LABEL}", weight), count_where("true", weight)
    )


def recall(prediction: str = "churn_risk", weight: str = "1") -> Column:
    """Return an aggregate for the true positive rate, which is null if no rows churned."""
    true_positives = count_where(f"{prediction} = 1 AND {LABEL} = 1", weight)
    return F.try_divide(true_positives, count_where(f"{LABEL} = 1", weight))


def confusion_metrics(
    prediction: str = "churn_risk", weight: str = "1"
) -> list[Column]:
    """Return aggregates for the four confusion matrix counts, followed by accuracy and recall."""
    counts = [
        count_where(
            f"{prediction} = {predicted_class} AND {LABEL} = {actual_class}", weight
        ).alias(name)
        for name, (predicted_class, actual_class) in _OUTCOMES.items()
    ]
    rates = accuracy(prediction, weight).alias("accuracy"), recall(
        prediction, weight
    ).alias("recall")
    return [*counts, *rates]


def roc_auc(predictions: DataFrame, weight: str = "1") -> float:
    """Compute the exact area under the ROC curve of ``probability`` against the label."""
    score_counts = predictions.groupBy("probability", LABEL).agg(
        count_where("true", weight).alias("rows")
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol=LABEL, weightCol="rows", numBins=0
    )
    return evaluator.evaluate(score_counts)


def threshold_sweep(
    predictions: DataFrame, threshold_percents: Sequence[int]
) -> DataFrame:
    """Compute recall, precision and accuracy of flagging rows above each threshold, in one scan."""
    conditions = [f"probability > {percent / 100}D" for percent in threshold_percents]
    threshold_structs = ", ".join(
        f"struct({percent} AS threshold_percent, count_if({condition}) AS flagged,"
        f" count_if({condition} AND {LABEL} = 1) AS true_positives)"
        for percent, condition in zip(threshold_percents, conditions)
    )
    counts = predictions.selectExpr(
        "count(*) AS rows",
        f"count_if({LABEL} = 1) AS positives",
        f"array({threshold_structs}) AS steps",
    )
    return counts.selectExpr("rows", "positives", "inline(steps)").selectExpr(
        "threshold_percent",
        "flagged",
        "true_positives",
        "try_divide(true_positives, positives) AS recall",
        "try_divide(true_positives, flagged) AS flag_precision",
        "try_divide(rows - positives - flagged + 2 * true_positives, rows) AS accuracy",
    )


def get_latest_predictions(prediction_log: DataFrame) -> DataFrame:
    """Return each customer's latest logged probability, breaking ties by highest ``log_id``."""
    predictions = prediction_log.select(KEY, "log_id", "logged_at", "probability")
    predictions = predictions.na.drop(subset=[KEY, "probability"])
    return dedup_by_key(predictions, [KEY], ["logged_at", "log_id"], last=True)


def with_outcomes(
    predictions: DataFrame, orders: DataFrame, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Label each prediction as churn unless a completed order follows it within ``churn_days``.

    A range join would pair all of a customer's predictions with all of their orders. Instead, time
    is bucketed into periods as long as the horizon. An order falls within the horizon if and only
    if the last order of the prediction's period is after the prediction, or the first order of the
    next period is within ``churn_days`` of it. Each prediction therefore looks up a single row.
    """

    def period_index(timestamp_column: str) -> Column:
        return F.floor(
            F.datediff(F.to_date(timestamp_column), F.lit(date(1970, 1, 1)))
            / churn_days
        )

    bucketed = predictions.withColumn("period", period_index("logged_at"))
    min_period, max_period = bucketed.select(F.min("period"), F.max("period")).first()
    order_bounds = (
        filter_status(orders)
        .withColumn("own", period_index("order_date"))
        .withColumn("period", F.expr("explode(array(own, own - 1))"))
        .where(F.col("period").between(min_period, max_period))
        .groupBy(KEY, "period")
        .agg(
            F.expr("max(order_date) FILTER (WHERE period = own) AS last_order"),
            F.expr("min(order_date) FILTER (WHERE period < own) AS next_order"),
        )
    )
    is_retained = f"last_order > logged_at OR next_order <= logged_at + INTERVAL {churn_days} DAYS"
    return lookup_join(bucketed, order_bounds, [KEY, "period"], "left").select(
        *predictions.columns, F.expr(f"IF({is_retained}, 0, 1)").alias(LABEL)
    )


def churn_rates(
    labelled: DataFrame,
    by: Sequence[Column | str],
    count_name: str,
    *extra_aggs: Column,
) -> DataFrame:
    """Return each group's row count (``count_name``), ``extra_aggs``, and churn count and rate."""
    return labelled.groupBy(*by).agg(
        F.count("*").alias(count_name),
        *extra_aggs,
        F.sum(LABEL).alias(f"churned_{count_name}"),
        F.avg(LABEL).alias("churn_rate"),
    )
