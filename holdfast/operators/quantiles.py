"""Exact quantiles for arbitrarily large columns.

Spark's ``percentile`` collects all of a group's distinct values in one task. This module instead
locates the target ranks in a histogram and subdivides only the buckets that contain them, until
each holds one distinct value. Every pass is a scan that shuffles only bucket counts. Small
integer counts take one pass, monetary amounts take two, and no column takes more than six.
"""

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from holdfast.operators.lookup import lookup_join
from holdfast.operators.staging import materialize

# The rank error of approximate quantiles over n values is at most n / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2500

# The first histogram is logarithmic, so it needs no prior scan of the data. Adjacent buckets
# differ by one part in 256, which gives about 600 buckets per order of magnitude. The offset
# exceeds the magnitude of any double's logarithm, so positive and negative buckets never overlap.
_LOG_BUCKET_SQL = """
    CASE WHEN value = 0 THEN 0
         ELSE floor(signum(value) * (ln(abs(double(value))) + 750) * 256) END
"""
_INTERPOLATE_SQL = """
    p -> IF(p.part = 0 OR at[p.rank] = at[p.rank + 1], at[p.rank],
            at[p.rank] + (at[p.rank + 1] - at[p.rank]) * p.part / p.base)
"""


class BucketSpec(NamedTuple):
    """Histogram bucketing strategy. It affects the number of passes, never the result."""

    cell: str = _LOG_BUCKET_SQL
    """SQL expression for the initial bucket of a ``value``. Must be non-decreasing in ``value``."""
    slices: int = 4096
    """Number of sub-buckets that each refinement pass splits a bucket into."""


# For uniformly distributed 64-bit integers. Two passes resolve about four billion ranges.
HASH_BUCKETS = BucketSpec("shiftright(value, 52)", 1 << 20)


def order_statistics(
    df: DataFrame,
    column: str,
    ranks: Sequence[str],
    by: Sequence[str] = (),
    weight: str = "1",
    buckets: BucketSpec = BucketSpec(),
) -> DataFrame:
    """Return the values at the given 0-based ranks of each group, as ``(*by, n, rank, value)``.

    Each rank is a SQL expression in ``n``, the group's value count with each row weighted by
    ``weight``. Nulls, NaN and out-of-range ranks are ignored.
    """
    values = df.selectExpr(*by, f"`{column}` AS value", f"{weight} AS weight")
    values = values.na.drop(subset="value").withColumn("cell", F.expr(buckets.cell))
    histogram = _histogram(values, [*by, "cell"])
    histogram = histogram.withColumns(
        {
            "n": F.sum("rows").over(Window.partitionBy(*by)),
            "below": _preceding_row_count(by),
        }
    )
    target_ranks = F.expr(f"explode(array_distinct(array({', '.join(ranks)})))")
    candidates = materialize(
        _filter_buckets_containing_rank(histogram.withColumn("rank", target_ranks))
    )

    sub_bucket_id = F.expr(
        f"floor(double(value - low) / double(high - low) * {buckets.slices})"
    )
    while not (unresolved := candidates.where("low < high")).isEmpty():
        joined = lookup_join(values, unresolved, [*by, "cell"], null_safe=bool(by))
        values_in_range = joined.where("value BETWEEN low AND high").withColumn(
            "slice", sub_bucket_id
        )
        sub_buckets = _histogram(
            values_in_range, [*by, "cell", "n", "rank", "below", "slice"]
        )
        sub_buckets = sub_buckets.withColumn(
            "below", F.col("below") + _preceding_row_count([*by, "rank"])
        )
        candidates = materialize(
            candidates.where("low = high").unionByName(
                _filter_buckets_containing_rank(sub_buckets).drop("slice")
            )
        )
    return candidates.select(*by, "n", "rank", F.col("low").alias("value"))


def quantiles(
    df: DataFrame,
    column: str,
    probabilities: Sequence[float],
    by: Sequence[str] = (),
    exact: bool = True,
    weight: str = "1",
) -> DataFrame:
    """Return ``(*by, n, quantiles)`` per group with values, the array in ``probabilities`` order.

    Exact quantiles are interpolated linearly at position ``probability * (n - 1)``, using decimal
    arithmetic for a decimal column. Approximate ones are actual column values, found in one pass.
    Sketches do not support weights, so passing a ``weight`` always gives exact quantiles.
    """
    if not exact and weight == "1":
        sketch = F.percentile_approx(
            column, list(probabilities), SKETCH_ACCURACY
        ).alias("quantiles")
        non_null_df = df.na.drop(subset=column)
        return (
            non_null_df.groupBy(*by).agg(F.count("*").alias("n"), sketch).where("n > 0")
        )

    # Positions are kept as fractions: in floats, 0.7 * 10 would fall just short of rank 7.
    ratios = [
        Fraction(p).limit_denominator(10**6).as_integer_ratio() for p in probabilities
    ]
    adjacent_ranks = [
        f"(n - 1) * {numerator} DIV {denominator} + {offset}"
        for numerator, denominator in ratios
        for offset in (0, 1)
    ]
    positions = ", ".join(
        f"named_struct('rank', (n - 1) * {numerator} DIV {denominator},"
        f" 'part', int((n - 1) * {numerator} % {denominator}), 'base', {denominator})"
        for numerator, denominator in ratios
    )
    value_sql = (
        "value"
        if isinstance(df.schema[column].dataType, DecimalType)
        else "double(value)"
    )
    values_by_rank = F.expr(
        f"map_from_entries(collect_list(struct(rank, {value_sql}))) AS at"
    )
    group_stats = (
        order_statistics(df, column, adjacent_ranks, by, weight)
        .groupBy(*by, "n")
        .agg(values_by_rank)
    )
    return group_stats.selectExpr(
        *by, "n", f"transform(array({positions}), {_INTERPOLATE_SQL}) AS quantiles"
    )


def _histogram(values: DataFrame, bucket_keys: list[str]) -> DataFrame:
    return values.groupBy(*bucket_keys).agg(
        F.sum("weight").alias("rows"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def _preceding_row_count(by: Sequence[str]) -> Column:
    """Count rows in a group's preceding buckets. The bucket count does not grow with its rows."""
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("low")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum("rows").over(preceding_window), F.lit(0))


def _filter_buckets_containing_rank(buckets: DataFrame) -> DataFrame:
    return buckets.where("rank >= below AND rank < below + rows").drop("rows")
