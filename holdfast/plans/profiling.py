"""Exploratory statistics for the shop tables and the raw customer file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators import profiling
from holdfast.operators.cleaning import IQR_MULTIPLIER
from holdfast.operators.lookup import lookup_join
from holdfast.operators.quantiles import quantiles
from holdfast.operators.reshaping import union_reports
from holdfast.operators.staging import materialize, stage
from holdfast.settings import KEY
from holdfast.sources.schemas import SHOP_TABLES
from holdfast.sources.tables import (
    create_local_table,
    read_with_inferred_schema,
    read_table,
    read_tables,
)

CATEGORICAL_COLUMNS = (
    "first_name",
    "last_name",
    "email",
    "country",
    "marketing_opt_in",
)
PERCENT_LEVELS = (0, 10, 20, 25, 30, 40, 50, 60, 70, 75, 80, 90, 100)


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row, column and cell counts for each shop table as a post-load check."""
    shapes = {
        table.name: profiling.table_shape(
            read_with_inferred_schema(spark, data_dir, table.name)
        )
        for table in SHOP_TABLES
    }
    return union_reports("table_name", shapes)


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in every column of the shop's tables and the raw customer file."""
    table_names = [*(table.name for table in SHOP_TABLES), "customer_history"]
    counts = {
        name: profiling.null_counts(read_with_inferred_schema(spark, data_dir, name))
        for name in table_names
    }
    return union_reports("table_name", counts)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric column of the raw customer file, with exact quartiles."""
    history = read_with_inferred_schema(spark, data_dir, "customer_history")
    return profiling.describe_numeric(history.drop("row_id"))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise absolute correlations for the numeric columns of the raw customer file."""
    history = read_with_inferred_schema(spark, data_dir, "customer_history")
    return profiling.correlation_matrix(history.drop("row_id"))


def column_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mode that imputation would use for each categorical customer column."""
    customers = read_table(spark, data_dir, "shop_customers")
    return profiling.column_modes(customers, CATEGORICAL_COLUMNS)


def order_total_quantiles(
    spark: SparkSession, data_dir: str, *, percents: Sequence[int] = PERCENT_LEVELS
) -> DataFrame:
    """Compute exact quantiles of order totals (deciles and quartiles by default)."""
    orders = read_table(spark, data_dir, "shop_orders")
    totals = orders.select(F.col("order_total").cast("double"))
    quantile_row = quantiles(
        totals, "order_total", [percent / 100 for percent in percents]
    ).first()
    records = (
        {
            "level_percent": percent,
            "quantile": quantile_row.quantiles[i] if quantile_row else None,
        }
        for i, percent in enumerate(percents)
    )
    return create_local_table(spark, records, "level_percent int, quantile double")


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the largest numeric columns in one pass each, with approximate quartiles."""
    orders, items = read_tables(spark, data_dir, "shop_orders", "shop_order_items")
    order_stats = profiling.approx_describe_numeric(orders, ["order_total"])
    return order_stats.unionByName(
        profiling.approx_describe_numeric(items, ["quantity", "unit_price"])
    )


def approx_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order total outliers per country, using IQR bounds from approximate quartiles."""
    customers, orders = read_tables(spark, data_dir, "shop_customers", "shop_orders")
    valid_orders = orders.select(KEY, "order_total").na.drop()
    totals = stage(
        lookup_join(valid_orders, customers.select(KEY, "country"), [KEY]).drop(KEY)
    )

    approx_quantiles = quantiles(
        totals, "order_total", [0.25, 0.75], by=["country"], exact=False
    )
    quartiles = approx_quantiles.selectExpr(
        "country", "n AS order_count", "quantiles[0] AS q1", "quantiles[1] AS q3"
    )
    # Approximate quantiles depend on input order, so materialize the bounds before applying them.
    bounds = materialize(
        quartiles.selectExpr(
            "*",
            f"CAST(q1 - {IQR_MULTIPLIER} * (q3 - q1) AS decimal(15,3)) AS lower_fence",
            f"CAST(q3 + {IQR_MULTIPLIER} * (q3 - q1) AS decimal(15,3)) AS upper_fence",
        )
    )
    totals_with_bounds = lookup_join(totals, bounds, ["country"], null_safe=True)
    is_outlier = F.expr("order_total NOT BETWEEN lower_fence AND upper_fence")
    return totals_with_bounds.groupBy(*bounds.columns).agg(
        F.count_if(is_outlier).alias("outliers")
    )
