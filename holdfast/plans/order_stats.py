"""Per-customer order statistics, updated incrementally by batch."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from holdfast.functions.numeric import exact_mean
from holdfast.operators.labels import filter_status
from holdfast.operators.staging import stage
from holdfast.settings import KEY
from holdfast.sources.keyed_table import KeyedTable
from holdfast.sources.schemas import BIGINT, ORDERS, TEXT, TIME, schema_of
from holdfast.sources.storage import output_dir, releasing_scratch, require_input
from holdfast.sources.tables import create_local_table, read_table

# Partial aggregates per customer and batch. Means cannot be merged, so the sum and count are stored
# instead. Each batch has a metadata row (null customer_id) holding its order count and checksum.
_ORDER_STATS_SCHEMA = schema_of(
    customer_id=BIGINT,
    batch=TEXT,
    total_orders=BIGINT,
    last_order_date=TIME,
    spend=DecimalType(28, 2),
    priced_orders=BIGINT,
    digest=TEXT,
)
_HISTORY_PREFIX = "history-"


class OrderStatsTable:
    """The persisted ``order_stats`` table. Batch merges are idempotent and order-independent.

    Redelivering a batch with different orders replaces its previous aggregates.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self._spark = spark
        self._table = KeyedTable(
            spark, f"{out_dir}/order_stats", _ORDER_STATS_SCHEMA, [KEY, "batch"]
        )

    def merge(self, orders: DataFrame, batch: Column, covered: Column) -> None:
        """Upsert the new and changed batches in ``orders``, with one commit per batch.

        ``batch`` evaluates to each order's batch name. Stored batches that match the ``covered``
        predicate but no longer have any orders are cleared.
        """
        completed = (
            filter_status(orders).where(F.isnotnull(KEY)).withColumn("batch", batch)
        )
        hash_cols = [KEY, "order_date", "order_total"]
        checksum = F.sum(
            F.xxhash64(*hash_cols, *map(F.isnull, hash_cols)).cast("decimal(20, 0)")
        )
        digest = F.concat_ws(":", F.count("*"), checksum)
        incoming = dict(completed.groupBy("batch").agg(digest).collect())
        stored = self._table.read().where(covered)
        existing = dict(stored.where(F.isnull(KEY)).select("batch", "digest").collect())
        changed = sorted(
            name
            for name in incoming | existing
            if incoming.get(name) != existing.get(name)
        )
        if not changed:
            return

        batch_stats = completed.where(F.col("batch").isin(changed)).groupBy(
            KEY, "batch"
        )
        batch_stats = batch_stats.agg(
            F.count("*").alias("total_orders"),
            F.max("order_date").alias("last_order_date"),
            F.sum("order_total").alias("spend"),
            F.count("order_total").alias("priced_orders"),
        )
        with releasing_scratch(self._spark):
            batch_stats = stage(batch_stats, "batch")
            for name in changed:
                df = batch_stats.where(F.col("batch") == name)
                if name in existing:
                    # Null out the aggregates of customers who are no longer in the batch.
                    old_keys = (
                        stored.where(F.col("batch") == name)
                        .select(KEY, "batch")
                        .na.drop()
                    )
                    df = df.join(old_keys, [KEY, "batch"], "full")
                metadata = {"batch": name, "digest": incoming.get(name)}
                updates = create_local_table(
                    self._spark, [metadata], _ORDER_STATS_SCHEMA
                ).unionByName(df, True)
                self._table.upsert(uuid.uuid4().hex, updates)

    def read(self) -> DataFrame:
        """Return statistics across all batches for each customer with a completed order."""
        by_customer = self._table.read().where("total_orders > 0").groupBy(KEY)
        return by_customer.agg(
            F.sum("total_orders").alias("total_orders"),
            F.max("last_order_date").alias("last_order_date"),
            exact_mean(F.sum("spend"), F.sum("priced_orders")).alias("avg_order_value"),
            F.count("*").cast("int").alias("batches"),
        )


def merge_order_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update ``order_stats`` from the order history, with one batch per calendar quarter.

    Undated orders form a separate batch. Reruns, including after an interruption, merge only the
    quarters that are missing or whose orders have changed.
    """
    stats = OrderStatsTable(spark, output_dir(spark, out_dir))
    quarter = F.concat(F.year("order_date"), F.lit("-Q"), F.quarter("order_date"))
    batch = F.concat(F.lit(_HISTORY_PREFIX), F.coalesce(quarter, F.lit("undated")))
    orders = read_table(spark, data_dir, "shop_orders")
    stats.merge(orders, batch, covered=F.col("batch").startswith(_HISTORY_PREFIX))
    return stats.read()


def merge_order_batch(
    spark: SparkSession, orders_path: str, out_dir: str, batch: str
) -> DataFrame:
    """Merge a Parquet file or directory of orders into ``order_stats`` as the given batch."""
    stats = OrderStatsTable(spark, out_dir)
    batch_name = f"delivered-{batch}"
    orders = spark.read.schema(ORDERS.schema).parquet(require_input(spark, orders_path))
    stats.merge(orders, F.lit(batch_name), covered=F.col("batch") == batch_name)
    return stats.read()
