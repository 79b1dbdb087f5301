"""Ranking and deduplication that avoid sorting a large table or group in a single task."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from holdfast.operators.lookup import lookup_join
from holdfast.operators.staging import collect_if_small, materialize, stage

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33


def with_row_index(df: DataFrame, order_by: Sequence[str], index_col: str) -> DataFrame:
    """Add a 0-based row index in ascending ``order_by`` order. The sort key must be unique.

    Large tables are range-partitioned and sorted within partitions. Each partition's indexes are
    then offset by the row count of the preceding partitions.
    """
    table = collect_if_small(df)
    if table is not None:
        ordered = table.sort_by(
            [(c, "ascending") for c in order_by], null_placement="at_start"
        )
        indexed = ordered.append_column(
            index_col, pa.array(range(table.num_rows), pa.int64())
        )
        schema = StructType([*df.schema, StructField(index_col, LongType())])
        return df.sparkSession.createDataFrame(indexed, schema)

    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    staged = stage(
        sorted_df.withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id() % 2**_ROW_BITS,
            }
        )
    )
    # The unpartitioned window is cheap because its input has only one row per range partition.
    offset = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
    offsets = materialize(
        staged.groupBy("_range").count().select("_range", offset.alias("_start"))
    )
    row_index = F.col("_start") + F.col("_place")
    return lookup_join(staged, offsets, ["_range"]).select(
        *df.columns, row_index.alias(index_col)
    )


def dedup_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    last: bool = False,
) -> DataFrame:
    """Keep the first (or last) row per key in ascending ``order_by`` order.

    Null keys form one group. Uses an aggregate instead of a window so that rows are partially
    aggregated before the shuffle.
    """
    agg_func = F.max_by if last else F.min_by
    non_keys = [name for name in df.columns if name not in keys]
    deduped = df.groupBy(*keys).agg(
        agg_func(F.struct(*non_keys), F.struct(*order_by)).alias("_kept")
    )
    return deduped.select(
        *(name if name in keys else f"_kept.{name}" for name in df.columns)
    )


def top_n_rows(
    df: DataFrame, n: int, order_by: Sequence[Column | str], rank: str = "rank"
) -> DataFrame:
    """Return the top ``n`` rows, ranked from 1. Only each partition's top ``n`` are shuffled."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.withColumn(rank, F.row_number().over(Window.orderBy(*order_by)))
