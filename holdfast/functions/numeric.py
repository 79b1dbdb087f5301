"""Numeric expressions. NaN is treated as missing, which Spark does not do by default."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_number(column: str) -> Column:
    """Cast a numeric or boolean column to double, replacing NaN with null."""
    return F.nanvl(F.col(column).cast("double"), F.lit(None))


def as_feature(column: str) -> Column:
    """Cast a column to a numeric feature: true becomes 1; false, null and NaN become 0."""
    return F.coalesce(as_number(column), F.lit(0.0))


def exact_mean(total: Column, count: Column) -> Column:
    """Compute a mean from an exact sum. Spark's decimal ``avg`` keeps only six decimal places."""
    return F.try_divide(total.cast("double"), count)


def clip(
    value: Column, lower: float | None = None, upper: float | None = None
) -> Column:
    """Clip a value to the given bounds, preserving nulls."""
    clipped = value
    if lower is not None:
        clipped = F.greatest(clipped, F.lit(lower))
    if upper is not None:
        clipped = F.least(clipped, F.lit(upper))
    return F.when(value.isNotNull(), clipped)


def log_scale(count: Column | str) -> Column:
    """Scale order counts as ``ln(1 + count)`` for models and baselines; null if ``count <= -1``."""
    return F.log1p(count)


def sigmoid(margin: Column) -> Column:
    """Convert a decision score to a probability using the logistic function."""
    return 1.0 / (1.0 + F.exp(-margin))
