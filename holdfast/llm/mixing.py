"""Mix sources to target weights using hash-threshold sampling, without sorting documents.

Each document has a deterministic hash position. A source meets its target with a number of full
epochs plus the documents below a threshold position. The threshold comes from a histogram of sizes
by position, refining only the bucket where the budget is exhausted. Positions do not depend on the
budget, so a smaller mix is always a subset of a larger one.

Only built-in DataFrame functions are used. Windows run over one row per source or bucket.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.documents import (
    row_key,
    unnest_rows,
    text_or_empty,
    word_count,
    nest_rows,
)
from holdfast.operators.lookup import lookup_join
from holdfast.operators.staging import stage

_POSITION_BITS = 60
_BUCKET_BITS = 12
_TARGET_KEYS = ["source", "budget"]


def measure_documents(
    docs: DataFrame, size: Column | None = None, seed: int = 0
) -> DataFrame:
    """Stage each row's ``doc_id``, ``source``, ``size`` and ``position`` to avoid recomputation.

    ``size`` is an integer expression, by default the word count. Null or negative sizes become 0.
    """
    size = word_count(text_or_empty()) if size is None else size
    size = F.greatest(size.cast("long"), F.lit(0))
    return stage(docs.select("doc_id", "source", size.alias("size"), _position(seed)))


def plan_mix(
    doc_sizes: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    budgets: Sequence[float] = (1.0,),
    max_epochs: float = 1.0,
) -> DataFrame:
    """Compute ``source_size``, ``target``, ``epochs`` and ``threshold`` per source and budget.

    A budget is a multiple of the total corpus size, allocated to sources by weight. Each target is
    capped at ``max_epochs`` times its source's size, and the excess is redistributed to the others.
    ``weights`` is either a mapping from source to weight, where missing sources default to 0, or a
    sequence assigned round-robin to the sources in code point order, nulls last.

    Each source's sampled size is within half a document of its target. Null is treated as a regular
    source, a source of size 0 contributes nothing, and empty input yields an empty plan. Rows with
    the same id and text share a position and are sampled as one large document.
    """
    initial_shift = _POSITION_BITS - _BUCKET_BITS
    coarse_histogram = stage(_histogram(doc_sizes, ["source"], initial_shift))
    plan = stage(_compute_targets(coarse_histogram, weights, budgets, max_epochs))
    histogram = lookup_join(
        coarse_histogram, plan.select(*_TARGET_KEYS), ["source"], null_safe=True
    )
    for shift in range(initial_shift, -1, -_BUCKET_BITS):
        plan = stage(_refine_thresholds(plan, histogram, shift))
        unresolved = plan.where("wanted > 0").select(*_TARGET_KEYS, "threshold")
        if unresolved.isEmpty():
            break
        boundary_buckets = unresolved.withColumn(
            "parent", F.shiftright("threshold", shift)
        )
        bucketed_docs = doc_sizes.withColumn("parent", F.shiftright("position", shift))
        boundary_docs = lookup_join(
            bucketed_docs, boundary_buckets, ["source", "parent"], null_safe=True
        )
        histogram = _histogram(boundary_docs, _TARGET_KEYS, shift - _BUCKET_BITS)
    return plan.drop("wanted")


def count_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Join the plan on ``source`` and derive ``copies`` from ``position``, per row and budget."""
    extra_copy = (F.col("position") < F.col("threshold")).cast("int")
    joined = lookup_join(docs, plan, ["source"], null_safe=True)
    return joined.withColumn("copies", F.col("epochs") + extra_copy)


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    budget: float = 1.0,
    max_epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus, with one row per sampled copy and all columns preserved.

    See ``plan_mix`` for the targets. Null or empty text has size 0 and is sampled at its source's
    rate. The result does not depend on row order or partitioning.
    """
    plan = plan_mix(measure_documents(docs, size, seed), weights, [budget], max_epochs)
    with_copies = count_copies(nest_rows(docs, F.col("source"), _position(seed)), plan)
    return unnest_rows(
        with_copies.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    )


def _position(seed: int) -> Column:
    row_hash = F.xxhash64(F.lit(seed), *row_key())
    return F.shiftrightunsigned(row_hash, 64 - _POSITION_BITS).alias("position")


def _histogram(doc_sizes: DataFrame, keys: list[str], shift: int) -> DataFrame:
    return doc_sizes.groupBy(
        *keys, F.shiftright("position", shift).alias("bucket")
    ).agg(
        F.sum("size").alias("size"),
        (F.min("position") < F.max("position")).alias("divisible"),
    )


def _weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("A mix needs at least one weight, and none below zero")
    weight_array = F.lit([float(value) for value in values])
    if isinstance(weights, Mapping):
        source_matches = F.array(
            *(F.col("source").eqNullSafe(F.lit(name)) for name in weights)
        )
        index = F.array_position(source_matches, True).cast("int") - 1
        return F.coalesce(F.get(weight_array, index), F.lit(0.0))
    index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.get(weight_array, index % len(values))


def _compute_targets(
    histogram: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    budgets: Sequence[float],
    max_epochs: float,
) -> DataFrame:
    """Compute each source's target, split into full ``epochs`` and a remainder, ``wanted``."""
    sources = histogram.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumns(
        {"weight": _weight(weights), "cap": F.col("source_size") * float(max_epochs)}
    ).withColumn(
        "budget", F.explode(F.lit(sorted({float(budget) for budget in budgets})))
    )

    # Water-filling: sources reach their caps in order of cap / weight. Capping a prefix of them
    # leaves the rest some size per unit weight; redistribution converges to the max over prefixes.
    budget_window = Window.partitionBy("budget")
    cap_window = budget_window.orderBy(
        F.try_divide("cap", "weight").asc_nulls_last(), "source"
    )
    capped_size = F.sum("cap").over(cap_window) - F.col("cap")
    remaining_weight = F.sum("weight").over(
        budget_window.orderBy(
            F.try_divide("cap", "weight").desc_nulls_first(), F.desc("source")
        )
    )
    total_size = F.col("budget") * F.sum("source_size").over(budget_window)
    levels = sources.withColumn(
        "level", F.try_divide(total_size - capped_size, remaining_weight)
    )
    allocation = F.col("weight") * F.coalesce(
        F.max("level").over(budget_window), F.lit(0.0)
    )

    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast(
        "int"
    )
    return levels.withColumn("target", F.least("cap", allocation)).select(
        *_TARGET_KEYS,
        "source_size",
        "target",
        epochs.alias("epochs"),
        F.lit(0).cast("long").alias("threshold"),
        (F.col("target") - epochs * F.col("source_size")).alias("wanted"),
    )


def _refine_thresholds(plan: DataFrame, histogram: DataFrame, shift: int) -> DataFrame:
    """Advance each threshold to the bucket where its budget is exhausted.

    Refinement ends at a bucket with a single position. That document is included if doing so
    brings the total at least as close to the target.
    """
    preceding_size = F.sum("size").over(
        Window.partitionBy(*_TARGET_KEYS).orderBy("bucket")
    ) - F.col("size")
    buckets = histogram.withColumn("before", preceding_size).withColumnsRenamed(
        {"source": "of_source", "budget": "of_budget"}
    )
    remaining = F.col("wanted") - F.col("before")
    join_condition = F.expr("source <=> of_source AND budget = of_budget") & (
        remaining > 0
    )
    joined = plan.join(buckets, join_condition & (remaining <= F.col("size")), "left")

    include_bucket = ~F.col("divisible") & (2 * remaining >= F.col("size"))
    threshold = F.shiftleft(F.col("bucket") + include_bucket.cast("int"), shift)
    return joined.withColumns(
        {
            "threshold": F.coalesce(threshold, "threshold"),
            "wanted": F.when(F.col("divisible"), remaining).otherwise(0.0),
        }
    ).select(*plan.columns)
