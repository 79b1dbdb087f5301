"""The Population Stability Index (PSI) as expressions over arrays of bin counts."""

from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.settings import DRIFT_BINS

# Lower bound on a bin's proportion, so that an empty bin does not make the PSI infinite.
MIN_BIN_PROPORTION = 0.0001


def snap(value: Column) -> Column:
    """Round to nine decimals so that floating-point error cannot move a value off a bin edge."""
    return F.when(F.abs(value) < 1e15, F.rint(value * 1e9) / 1e9).otherwise(value)


def bin_counts(
    value: str, edges: str, bins: int = DRIFT_BINS, weight: str = "1"
) -> Column:
    """Aggregate values into per-bin counts, given an array of ascending inner edges.

    Lower edges are inclusive. The result is always zero-padded to ``bins`` entries. The aggregation
    state is one counter per bin, which is all that a streaming query has to store.
    """
    filters = [
        f"{value} IS NOT NULL",
        *(f"{value} >= get({edges}, {k})" for k in range(bins - 1)),
    ]
    tail_counts = [
        f"coalesce(sum(IF({condition}, {weight}, 0)), 0)" for condition in filters
    ]
    counts = (
        f"{tail} - {next_tail}" for tail, next_tail in pairwise([*tail_counts, "0"])
    )
    return F.expr(f"array({', '.join(counts)})")


def total(counts: Column | str) -> Column:
    """Sum an array of bin counts."""
    return F.aggregate(counts, F.lit(0).cast("bigint"), lambda acc, count: acc + count)


def bin_proportions(counts: Column | str) -> Column:
    """Return each bin's proportion, floored at ``MIN_BIN_PROPORTION`` and not renormalized."""
    size = total(counts)
    return F.transform(
        counts, lambda n: F.greatest(F.try_divide(n, size), F.lit(MIN_BIN_PROPORTION))
    )


def contribution(baseline_share: Column, live_share: Column) -> Column:
    """Return one bin's contribution to the PSI, which is always non-negative."""
    return (live_share - baseline_share) * F.log(live_share / baseline_share)


def population_stability_index(
    baseline_counts: Column | str, live_counts: Column | str
) -> Column:
    """Compute the PSI of two arrays of bin counts, or null if either has no observations."""
    terms = F.zip_with(
        bin_proportions(baseline_counts), bin_proportions(live_counts), contribution
    )
    psi = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
    return F.when(
        F.least(F.array_max(baseline_counts), F.array_max(live_counts)) > 0, psi
    )
