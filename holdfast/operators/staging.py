"""Materialization of intermediate results, so they are computed once and survive executor loss."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation

from holdfast.sources.storage import scratch_path

# Session config key and default for the maximum number of rows to hold on the driver.
MAX_LOCAL_ROWS = ("spark.holdfast.maxLocalRows", "10000")


def stage(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write a DataFrame to the shared scratch directory as Parquet and read it back."""
    spark = df.sparkSession
    path = scratch_path(spark)
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


def stage_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, object]]:
    """Stage a DataFrame and return it with the aggregate metrics observed during the write."""
    observation = Observation()
    staged = stage(
        df.observe(observation, *(c.alias(name) for name, c in metrics.items()))
    )
    return staged, observation.get


def collect_if_small(df: DataFrame) -> pa.Table | None:
    """Collect to Arrow, or return None if over the row limit. Fetches at most limit + 1 rows."""
    limit = int(df.sparkSession.conf.get(*MAX_LOCAL_ROWS))
    head = df.limit(limit + 1).toArrow()
    return head if head.num_rows <= limit else None


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a typically small result as a local table, or stage it if it is too large.

    Either way, it is computed only once and Spark gets accurate size statistics.
    """
    cached_df = df.persist()
    try:
        table = collect_if_small(cached_df)
        if table is None:
            return stage(cached_df)
    finally:
        cached_df.unpersist()
    return df.sparkSession.createDataFrame(table, df.schema)
