"""Jobs that build churn labels and churn reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.churn import churn_flag
from holdfast.functions.dates import signup_parts
from holdfast.operators.baskets import category_buyers
from holdfast.operators.evaluation import churn_rates
from holdfast.operators.labels import (
    label_customers,
    monthly_snapshots,
    recent_orders,
    with_activity,
    with_label,
)
from holdfast.settings import AS_OF, CHURN_DAYS, COMPLETED, KEY
from holdfast.sources.storage import output_dir
from holdfast.sources.tables import read_tables, overwrite_partitions

WINDOW_DAYS = (30, 60, 90, 120, 180)
FIRST_SNAPSHOT = date(2023, 4, 1)


def churn_labels(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, days: int = CHURN_DAYS
) -> DataFrame:
    """Label customers as churned after ``days`` without any order, or if they never ordered."""
    customers, orders = read_tables(spark, data_dir, "shop_customers", "shop_orders")
    return label_customers(customers, orders, as_of, days)


def lapsed_labels(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, days: int = CHURN_DAYS
) -> DataFrame:
    """Label only lapsed buyers as churned; customers who never ordered are not churned."""
    customers, orders = read_tables(spark, data_dir, "shop_customers", "shop_orders")
    return label_customers(customers, orders, as_of, days, null_is_churn=False)


def label_rule_comparison(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, days: int = CHURN_DAYS
) -> DataFrame:
    """Count churned customers by country under each churn definition, narrowest to broadest."""
    customers, orders = read_tables(spark, data_dir, "shop_customers", "shop_orders")
    last_order_dates = orders.groupBy(KEY).agg(
        F.max("order_date").alias("last_order"),
        F.max(F.when(F.col("status") == COMPLETED, F.col("order_date"))).alias(
            "last_completed"
        ),
    )
    return (
        customers.join(last_order_dates, KEY, "left")
        .groupBy("country")
        .agg(
            F.count("*").alias("customers"),
            F.sum(churn_flag("last_order", as_of, days, null_is_churn=False)).alias(
                "lapsed"
            ),
            F.sum(churn_flag("last_order", as_of, days)).alias("no_recent_order"),
            F.sum(churn_flag("last_completed", as_of, days)).alias(
                "no_recent_completed"
            ),
        )
    )


def churn_by_signup_cohort(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Report the churn rate by signup month and marketing opt-in."""
    customers, orders = read_tables(spark, data_dir, "shop_customers", "shop_orders")
    cohort_columns = [*signup_parts("signup_date"), "marketing_opt_in"]
    return churn_rates(
        with_label(customers, orders, as_of), cohort_columns, "customers"
    )


def churn_by_category(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Report the churn rate among the buyers of each product category."""
    customers, orders, items, products = read_tables(
        spark,
        data_dir,
        "shop_customers",
        "shop_orders",
        "shop_order_items",
        "shop_products",
    )
    labels = with_label(customers.select(KEY), orders, as_of)
    buyers = category_buyers(orders, items, products).join(labels, KEY)
    return churn_rates(buyers, ["category"], "buyers")


def churn_window_sensitivity(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    windows: Sequence[int] = WINDOW_DAYS,
) -> DataFrame:
    """Compute the churn rate for each inactivity window length in a single pass."""
    customers, orders = read_tables(spark, data_dir, "shop_customers", "shop_orders")
    churn_counts = (
        F.count_if(churn_flag("last_order_date", as_of, days) == 1) for days in windows
    )
    counts = with_activity(
        customers, recent_orders(orders, as_of, max(windows)), as_of
    ).select(
        F.count("*").alias("customers"),
        F.map_from_arrays(F.lit(list(windows)), F.array(*churn_counts)).alias(
            "by_window"
        ),
    )
    by_window = F.explode("by_window").alias("window_days", "churned_customers")
    return counts.select("customers", by_window).select(
        "window_days",
        "customers",
        "churned_customers",
        F.try_divide("churned_customers", "customers").alias("churn_rate"),
    )


def monthly_label_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first: date = FIRST_SNAPSHOT,
    last: date = AS_OF,
) -> DataFrame:
    """Backfill point-in-time customer labels for the first day of each month in a date range.

    ``label_snapshots`` is partitioned by snapshot date. A rerun overwrites only its date range.
    """
    out_dir = output_dir(spark, out_dir)
    first = first.replace(day=1)
    customers, orders = read_tables(spark, data_dir, "shop_customers", "shop_orders")
    snapshots = monthly_snapshots(customers, orders, first, last)
    month_starts = F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))
    dates = spark.range(1).select(F.explode(month_starts).alias("as_of_day"))
    written = overwrite_partitions(
        snapshots, out_dir, "label_snapshots", "as_of_day", covering=dates
    )
    return written.where(F.col("as_of_day").between(first, last))
