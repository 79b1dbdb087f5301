"""Shard rows along a Hilbert curve so that a filter on any clustering column skips most files.

Each dimension is quantised into equal-frequency buckets. The curve only steps between adjacent grid
cells, so a contiguous range covers a compact region. Shards are equal-sized ranges of rows in curve
order; the id breaks ties within a cell, so even a heavily skewed cell is split evenly.

Only DataFrame functions are used. The driver collects just the bucket boundaries, one total per
range partition and one boundary per shard.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.shapes import with_pushdown_barrier
from holdfast.llm.documents import unnest_rows, nest_rows
from holdfast.operators.lookup import lookup_join
from holdfast.operators.staging import stage
from holdfast.session import run_concurrently


def hilbert_index(df: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Replace coordinates in ``[0, 2**bits)`` with their Hilbert index, ``curve_index``.

    The transform is from Skilling, "Programming the Hilbert curve" (2004).
    """
    if not 0 < len(axes) * bits <= 63:
        raise ValueError(
            "The curve index needs between 1 and 63 bits over all dimensions"
        )
    # Stop Spark from inlining constant coordinates, which would multiply them at every step below.
    coordinates = with_pushdown_barrier(coordinates=F.struct(*axes))
    df = df.select("*", coordinates).select(*df.drop(*axes).columns, "coordinates.*")
    first_axis = F.col(axes[0])
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            # Orient the sub-cube: reflect the first axis's low bits, or swap them with this axis's.
            reflect = F.col(axis).bitwiseAND(1 << level) != 0
            swap = F.when(reflect, 0).otherwise(
                first_axis.bitwiseXOR(F.col(axis)).bitwiseAND(low_mask)
            )
            rotated = first_axis.bitwiseXOR(F.when(reflect, low_mask).otherwise(swap))
            df = df.withColumns({axis: F.col(axis).bitwiseXOR(swap), axes[0]: rotated})

    interleaved = " | ".join(
        f"shiftleft(bigint(getbit(`{axis}`, {level})), {level * len(axes) + offset})"
        for level in range(bits)
        for offset, axis in enumerate(reversed(axes))
    )
    df = df.withColumn("curve_index", F.expr(interleaved))
    index = F.col("curve_index")
    # The interleaved bits are the Gray code of the index.
    for shift in (1, 2, 4, 8, 16, 32):
        df = df.withColumn("curve_index", index.bitwiseXOR(F.shiftright(index, shift)))
    return df.drop(*axes)


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    weight: Column | None = None,
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot``, the zero-based row number within the shard.

    Shard sizes differ by at most one row or, given an integer ``weight`` such as bytes, are within
    one row's weight of the mean. Null weights and weights below 1 count as 1. The sort shuffles all
    columns, so pass only metadata; ``write_shards`` shuffles the text once.

    Null dimension values sort first. Ties are broken by ``doc_id``, nulls first, and each duplicate
    row gets its own slot. With fewer rows than shards, some shards are empty; empty input returns
    no rows. Existing columns with the output names are overwritten.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    weight = F.lit(1) if weight is None else weight
    sharded = _split_into_shards(
        _with_curve_index(df, dimensions, bits, weight), num_shards
    )
    first_ranks = sharded.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    joined = lookup_join(sharded, stage(first_ranks), ["shard"])
    with_slot = joined.withColumn("slot", F.col("rank") - F.col("first_rank"))
    return unnest_rows(with_slot, "curve_index", "shard", "slot")


def write_shards(
    df: DataFrame,
    path: str,
    dimensions: Sequence[str],
    num_shards: int,
    weight: Column | None = None,
    bits: int = 8,
) -> None:
    """Write the shards of ``assign_shards`` as Parquet, in curve order, to new ``shard=N`` folders.

    Boundaries are computed from metadata only. Rows with the same id and cell share a shard.
    """
    indexed = _with_curve_index(
        df, dimensions, bits, F.lit(1) if weight is None else weight
    )
    sort_key = F.struct("curve_index", "doc_id")
    assignments = _split_into_shards(indexed.drop("row"), num_shards)
    bounds = (
        assignments.groupBy("shard")
        .agg(F.min(sort_key).alias("first"))
        .orderBy("shard")
        .collect()
    )
    key_type = indexed.select(sort_key).schema[0].dataType
    min_keys = [F.struct(*map(F.lit, bound.first)).cast(key_type) for bound in bounds]
    sharded = indexed.withColumn(
        "shard", _step_function(sort_key, min_keys, [bound.shard for bound in bounds])
    )
    ordered = sharded.repartition(num_shards, "shard").sortWithinPartitions(
        "shard", sort_key
    )
    unnest_rows(ordered, "shard").write.partitionBy("shard").parquet(path)


def _with_curve_index(
    df: DataFrame, dimensions: Sequence[str], bits: int, weight: Column
) -> DataFrame:
    quantisers = [
        lambda name=name: _quantile_bucket(df, name, bits) for name in dimensions
    ]
    buckets = run_concurrently(df.sparkSession, quantisers)
    axes = {f"axis_{idx}": bucket for idx, bucket in enumerate(buckets)}
    nested = nest_rows(
        df,
        F.col("doc_id"),
        F.greatest(weight.cast("long"), F.lit(1)).alias("weight"),
        *(bucket.alias(axis) for axis, bucket in axes.items()),
    )
    return hilbert_index(nested, list(axes), bits)


def _quantile_bucket(df: DataFrame, dimension: str, bits: int) -> Column:
    """Return each value's quantile bucket, based on the midpoint rank of its rows."""
    value_counts = df.groupBy(F.col(dimension).alias("value")).agg(
        F.count("*").alias("weight")
    )
    ranked, total_weight = _running_totals(value_counts, ["value"])
    by_bucket = ranked.groupBy(_weighted_bucket(1 << bits, total_weight).alias("cell"))
    bounds = by_bucket.agg(F.min("value").alias("lowest")).where("lowest IS NOT NULL")
    bounds = sorted(bounds.collect(), key=lambda bound: bound.cell)
    min_values = [
        F.lit(bound.lowest).cast(value_counts.schema["value"].dataType)
        for bound in bounds
    ]
    return _step_function(
        F.col(dimension), min_values, [bound.cell for bound in bounds]
    )


def _split_into_shards(indexed: DataFrame, num_shards: int) -> DataFrame:
    ranked, total_weight = _running_totals(stage(indexed), ["curve_index", "doc_id"])
    return stage(ranked.withColumn("shard", _weighted_bucket(num_shards, total_weight)))


def _running_totals(df: DataFrame, order_by: list[str]) -> tuple[DataFrame, int]:
    """Add ``rank`` and ``before`` (the preceding rows' ``weight``); also return the total weight.

    Rows are range-partitioned, and each partition is offset by the totals of earlier partitions.
    """
    partitioned = stage(
        df.repartitionByRange(*order_by).withColumn("range", F.spark_partition_id())
    )
    stats = sorted(
        partitioned.groupBy("range").agg(F.count("*"), F.sum("weight")).collect()
    )
    counts, weights = ([0] * (stats[-1].range + 1 if stats else 1) for _ in range(2))
    for partition_id, count, weight in stats:
        counts[partition_id], weights[partition_id] = count, weight

    def get_partition_offset(totals: list[int]) -> Column:
        offsets = ", ".join(f"{total}L" for total in accumulate(totals, initial=0))
        return F.get(F.expr(f"array({offsets})"), "range")

    window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        "rank": get_partition_offset(counts) + F.row_number().over(window) - 1,
        "before": get_partition_offset(weights)
        + F.sum("weight").over(window)
        - F.col("weight"),
    }
    return partitioned.withColumns(totals).drop("range"), sum(weights)


def _weighted_bucket(num_buckets: int, total_weight: int) -> Column:
    """Return the equal-weight bucket containing the midpoint of a row's cumulative weight range."""
    bucket_expr = f"CAST(2 * before + weight AS DECIMAL(20, 0)) * {num_buckets} DIV {2 * max(total_weight, 1)}L"
    return F.expr(bucket_expr).cast("int")


def _step_function(value: Column, bounds: list[Column], levels: list[int]) -> Column:
    """Binary-search ascending ``bounds``; return the level of the last one <= ``value``, or 0."""
    if not bounds:
        return F.lit(0)
    bounds_array = F.array(*bounds)
    steps = F.lit([1 << power for power in reversed(range(len(bounds).bit_length()))])
    insertion_point = F.aggregate(
        steps,
        F.lit(0),
        lambda idx, step: F.when(
            F.get(bounds_array, idx + step - 1) <= value, idx + step
        ).otherwise(idx),
    )
    return F.get(F.lit([0, *levels]), insertion_point)
