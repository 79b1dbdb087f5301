"""Customer purchase metrics derived from order lines and the product catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.labels import filter_status
from holdfast.operators.lookup import lookup_join
from holdfast.settings import KEY

_MEASURES = {
    "item_lines": "bigint",
    "units": "bigint",
    "item_spend": "decimal(38,2)",
    "distinct_products": "bigint",
}


def purchased_items(orders_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Return the line items of completed orders, each with its customer ID."""
    order_customers_df = (
        filter_status(orders_df).where(F.col(KEY).isNotNull()).select("order_id", KEY)
    )
    return lookup_join(items_df, order_customers_df, ["order_id"])


def category_buyers(
    orders_df: DataFrame, items_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Return distinct (customer ID, purchased category) pairs, including null categories."""
    purchases_df = purchased_items(orders_df, items_df.select("order_id", "product_id"))
    categories_df = products_df.select("product_id", "category")
    enriched_df = lookup_join(
        purchases_df, categories_df, ["product_id"], skewed_like=items_df
    )
    return enriched_df.select(KEY, "category").distinct()


def basket_profile(
    customers_df: DataFrame,
    orders_df: DataFrame,
    items_df: DataFrame,
    products_df: DataFrame,
) -> DataFrame:
    """Return each customer's volume, spend, distinct products and top category by line count.

    To mitigate skew, lines are aggregated by product, then category, then customer. This spreads
    the largest customers across many tasks until their row counts have been reduced.
    """
    per_product_df = (
        purchased_items(orders_df, items_df)
        .groupBy(KEY, "product_id")
        .agg(
            F.count("*").alias("item_lines"),
            F.sum("quantity").alias("units"),
            F.sum(F.col("quantity") * F.col("unit_price")).alias("item_spend"),
        )
        .withColumn("distinct_products", F.isnotnull("product_id").cast("int"))
    )
    sum_exprs = [F.sum(measure).alias(measure) for measure in _MEASURES]
    categories_df = products_df.select("product_id", "category")
    per_category_df = (
        lookup_join(
            per_product_df, categories_df, ["product_id"], "left", skewed_like=items_df
        )
        .groupBy(KEY, "category")
        .agg(*sum_exprs)
    )
    sort_key = F.when(
        F.isnotnull("category"), F.struct(-F.col("item_lines"), "category")
    )
    per_customer_df = per_category_df.groupBy(KEY).agg(
        *sum_exprs, F.min(sort_key)["category"].alias("top_category")
    )
    measures = (
        F.coalesce(c, F.lit(0)).cast(dtype).alias(c) for c, dtype in _MEASURES.items()
    )
    return customers_df.join(per_customer_df, KEY, "left").select(
        KEY, *measures, "top_category"
    )
