"""Feature standardization using training set statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.numeric import as_feature
from holdfast.models.model import ModelInput


def fit_scaling(
    df: DataFrame, features: Sequence[str], weight: str | None = None
) -> tuple[ModelInput, ...]:
    """Compute each feature's mean and population standard deviation.

    Constant features scale to exactly 0. ``weight`` names an optional frequency weight column.
    MLlib's ``StandardScaler`` is unsuitable because it divides by the sample standard deviation.
    """
    columns = [as_feature(feature) for feature in features]
    if weight is None:
        means, stddevs = map(F.avg, columns), map(F.stddev_pop, columns)
    else:
        weighted_means = df.select(
            *(_mean(column, weight) for column in columns)
        ).first()
        means = [F.lit(value).cast("double") for value in weighted_means]
        deviations = (column - mean for column, mean in zip(columns, means))
        stddevs = (
            F.sqrt(_mean(deviation * deviation, weight)) for deviation in deviations
        )
    bounds = map(F.min, columns), map(F.max, columns)
    stats = df.select(*map(F.array, *bounds, means, stddevs)).first()
    return tuple(
        (
            ModelInput(feature, low or 0.0, 1.0)
            if low == high
            else ModelInput(feature, mean, stddev)
        )
        for feature, (low, high, mean, stddev) in zip(features, stats)
    )


def standardize(df: DataFrame, scaling: Sequence[ModelInput]) -> DataFrame:
    """Replace each feature with its standardized value."""
    return df.withColumns({scaler.feature: scaler.scaled() for scaler in scaling})


def _mean(column: Column, weight: str) -> Column:
    return F.try_divide(F.sum(column * F.col(weight)), F.sum(weight))
