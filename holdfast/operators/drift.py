"""Measure drift between baseline and live data using the baseline's quantile bins.

Nulls and NaN are ignored on both sides. The outermost bins are open-ended, so a constant or
binary baseline usually has a single bin and cannot show drift; reports include the bin count.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.errors import EmptyInputError
from holdfast.functions.numeric import as_number
from holdfast.functions.stability import (
    bin_counts,
    contribution,
    bin_proportions,
    snap,
    population_stability_index,
    total,
)
from holdfast.operators.lookup import lookup_join
from holdfast.operators.quantiles import quantiles
from holdfast.operators.reshaping import melt, name_at
from holdfast.operators.staging import materialize
from holdfast.settings import DRIFT_BINS, DRIFT_THRESHOLD


@dataclass(frozen=True)
class BaselineBins:
    """Baseline histogram for one column: the inner bin edges and the count in each bin."""

    edges: list[float]
    counts: list[int]

    def drift(
        self,
        live: DataFrame,
        column: str,
        by: Sequence[Column | str] = (),
        threshold: float = DRIFT_THRESHOLD,
        weight: str = "1",
    ) -> DataFrame:
        """Compute ``(*by, live_rows, psi, drifted)`` in one batch or streaming aggregation.

        ``weight`` names a column of row counts if the live data is pre-aggregated.
        """
        live_counts = _count_in_bins(live, column, self.edges, by, weight)
        psi = population_stability_index(F.lit(self.counts), "counts")
        metrics = live_counts.withColumns({"live_rows": total("counts"), "psi": psi})
        return metrics.withColumn("drifted", F.col("psi") > threshold).drop("counts")


def compute_bin_edges(
    baseline: DataFrame,
    column: str,
    by: Sequence[str] = (),
    bins: int = DRIFT_BINS,
    exact: bool = True,
    weight: str = "1",
) -> DataFrame:
    """Return ``(*by, edges)`` with each group's distinct quantiles, excluding the min and max."""
    values = baseline.withColumn(column, as_number(column))
    group_quantiles = quantiles(
        values, column, [step / bins for step in range(bins + 1)], by, exact, weight
    )
    cut_points = group_quantiles.withColumn(
        "cuts", F.array_distinct(F.transform("quantiles", snap))
    )
    return cut_points.selectExpr(
        *by, "slice(cuts, 2, greatest(size(cuts) - 2, 0)) AS edges"
    )


def fit_baseline_bins(
    baseline: DataFrame, column: str, bins: int = DRIFT_BINS, exact: bool = True
) -> BaselineBins:
    """Fit quantile bins to a baseline column. Raises ``EmptyInputError`` if it has no values."""
    edges_row = compute_bin_edges(baseline, column, bins=bins, exact=exact).first()
    if edges_row is None:
        raise EmptyInputError(f"The baseline has no values in column {column}")
    return BaselineBins(
        edges_row.edges,
        _count_in_bins(baseline, column, edges_row.edges).first().counts,
    )


def compare_groups(
    baseline: DataFrame,
    live: DataFrame,
    column: str,
    by: Sequence[str],
    bins: int = DRIFT_BINS,
    continuous: bool = False,
) -> DataFrame:
    """Return ``(*by, bins, baseline_counts, live_counts)`` for each group in either input.

    Each group has its own bin edges. Rows are pre-aggregated by value, unless the column is
    ``continuous``: it then has few repeated values, so its rows are binned directly.
    """
    value = as_number(column).alias("value")
    if continuous:
        weighted_inputs = (
            df.select(*by, value, F.lit(1).alias("count")) for df in (baseline, live)
        )
        return _compare_value_counts(*weighted_inputs, by, bins)
    baseline, live = (df.groupBy(*by, value).count() for df in (baseline, live))
    return _compare_value_counts(materialize(baseline), live, by, bins)


def compare_features(
    baseline: DataFrame,
    live: DataFrame,
    features: Sequence[str],
    bins: int = DRIFT_BINS,
) -> DataFrame:
    """Compare as in ``compare_groups``, grouped by ``feature`` so all features share one scan."""
    return _compare_value_counts(
        materialize(_count_feature_values(baseline, features)),
        _count_feature_values(live, features),
        ["feature"],
        bins,
    )


def drift_report(
    comparison: DataFrame, threshold: float = DRIFT_THRESHOLD
) -> DataFrame:
    """Return the PSI and drift flag per group. Both are null if either side has no values."""
    group_columns = comparison.drop("bins", "baseline_counts", "live_counts").columns
    metrics = comparison.withColumn(
        "psi", population_stability_index("baseline_counts", "live_counts")
    )
    return metrics.select(
        *group_columns,
        total("baseline_counts").alias("baseline_rows"),
        total("live_counts").alias("live_rows"),
        F.when(F.isnotnull("psi"), F.col("bins")).alias("bins"),
        "psi",
        (F.col("psi") > threshold).alias("drifted"),
    )


def bin_shares(comparison: DataFrame) -> DataFrame:
    """Return each bin's proportions and PSI contribution, for groups with values on both sides."""
    group_columns = comparison.drop("bins", "baseline_counts", "live_counts").columns
    comparable = comparison.where(
        "array_max(baseline_counts) > 0 AND array_max(live_counts) > 0"
    )
    per_bin = comparable.selectExpr(
        "*", "explode(sequence(0, bins - 1)) AS bin"
    ).select(
        *group_columns,
        "bin",
        F.get("live_counts", "bin").alias("live_rows"),
        F.get(bin_proportions("baseline_counts"), "bin").alias("baseline_share"),
        F.get(bin_proportions("live_counts"), "bin").alias("live_share"),
    )
    psi_contribution = contribution(F.col("baseline_share"), F.col("live_share"))
    return per_bin.withColumn("contribution", psi_contribution)


def baseline_profile(
    baseline: DataFrame, features: Sequence[str], bins: int = DRIFT_BINS
) -> DataFrame:
    """Return one row per feature and bin with its edges and count. Unbounded edges are null."""
    value_counts = materialize(_count_feature_values(baseline, features))
    edges = materialize(
        compute_bin_edges(value_counts, "value", ["feature"], bins, weight="count")
    )
    per_bin = (
        lookup_join(
            value_counts.withColumn("value", snap(F.col("value"))), edges, ["feature"]
        )
        .groupBy("feature", "edges")
        .agg(bin_counts("value", "edges", bins, weight="count").alias("counts"))
        .selectExpr("*", "explode(sequence(0, size(edges))) AS bin")
    )
    return per_bin.selectExpr(
        "feature",
        "bin",
        "get(edges, bin - 1) AS lower_edge",
        "get(edges, bin) AS upper_edge",
        "get(counts, bin) AS baseline_rows",
    )


def bins_from_profile(profile: DataFrame, feature: str) -> BaselineBins:
    """Load one feature's bins from a stored ``baseline_profile`` instead of the raw baseline."""
    bin_rows = sorted(
        profile.where(F.col("feature") == feature).collect(), key=lambda row: row.bin
    )
    if not bin_rows:
        raise EmptyInputError(f"The baseline profile has no bins for {feature}")
    return BaselineBins(
        [row.lower_edge for row in bin_rows[1:]],
        [row.baseline_rows for row in bin_rows],
    )


def _count_feature_values(df: DataFrame, features: Sequence[str]) -> DataFrame:
    value_counts = melt(df, features).groupBy("place", "value").count()
    return value_counts.select(name_at(features).alias("feature"), "value", "count")


def _compare_value_counts(
    baseline: DataFrame, live: DataFrame, by: Sequence[str], bins: int
) -> DataFrame:
    """Bin two ``(*by, value, count)`` DataFrames using the baseline's bin edges."""
    edges = materialize(compute_bin_edges(baseline, "value", by, bins, weight="count"))
    value = snap(F.col("value"))
    combined = baseline.withColumn("baseline", value).unionByName(
        live.withColumn("live", value), allowMissingColumns=True
    )
    return (
        lookup_join(combined, edges, by, "left", null_safe=True)
        .groupBy(*by)
        .agg(
            F.max(F.array_size("edges") + 1).alias("bins"),
            bin_counts("baseline", "edges", bins, weight="count").alias(
                "baseline_counts"
            ),
            bin_counts("live", "edges", bins, weight="count").alias("live_counts"),
        )
    )


def _count_in_bins(
    df: DataFrame,
    column: str,
    edges: list[float],
    by: Sequence[Column | str] = (),
    weight: str = "1",
) -> DataFrame:
    values = df.withColumns(
        {
            "_value": snap(as_number(column)),
            "_edges": F.lit(edges).cast("array<double>"),
        }
    )
    counts = bin_counts("_value", "_edges", len(edges) + 1, weight).alias("counts")
    return values.where(as_number(column).isNotNull()).groupBy(*by).agg(counts)
