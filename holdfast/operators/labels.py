"""Churn labels and order-based features per customer.

Orders are always aggregated to one row per customer before being joined to customers, because
Spark does not push aggregates below joins. This also limits skew: a customer with a third of all
orders contributes only one row per task to the shuffle.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.churn import churn_cutoff, churn_flag, days_since
from holdfast.functions.dates import start_of_day
from holdfast.functions.numeric import exact_mean
from holdfast.operators.encoding import encode_categories
from holdfast.settings import CHURN_DAYS, COMPLETED, KEY, LABEL


def filter_status(
    orders: DataFrame, statuses: Sequence[str] = (COMPLETED,)
) -> DataFrame:
    """Return the orders whose status exactly matches one of ``statuses``."""
    return orders.where(F.col("status").isin(*statuses))


def recent_orders(
    orders: DataFrame, as_of: date, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Return the completed orders placed on or after the churn cutoff."""
    return filter_status(orders).where(
        F.col("order_date") >= churn_cutoff(as_of, churn_days)
    )


def order_stats(orders: DataFrame) -> DataFrame:
    """Compute order count, last order date and mean value per customer, counting undated orders."""
    return orders.groupBy(KEY).agg(
        F.count("*").alias("total_orders"),
        F.max("order_date").alias("last_order_date"),
        exact_mean(F.sum("order_total"), F.count("order_total")).alias(
            "avg_order_value"
        ),
    )


def with_activity(
    customers: DataFrame,
    orders: DataFrame,
    as_of: date,
    churn_days: int = CHURN_DAYS,
    null_is_churn: bool = True,
) -> DataFrame:
    """Add order statistics, recency and the churn label to every customer.

    All input orders are included, even those after ``as_of``. Spark prunes any statistics that
    the caller does not select.
    """
    return customers.join(order_stats(orders), KEY, "left").withColumns(
        {
            "total_orders": F.coalesce("total_orders", F.lit(0)),
            "avg_order_value": F.coalesce("avg_order_value", F.lit(0.0)),
            "days_since_last_order": days_since("last_order_date", as_of),
            LABEL: churn_flag("last_order_date", as_of, churn_days, null_is_churn),
        }
    )


def with_label(
    customers: DataFrame, orders: DataFrame, as_of: date, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Add just the churn label, which requires shuffling only recent completed orders."""
    labelled = with_activity(
        customers, recent_orders(orders, as_of, churn_days), as_of, churn_days
    )
    return labelled.select(*customers.columns, LABEL)


def label_customers(
    customers: DataFrame,
    orders: DataFrame,
    as_of: date,
    churn_days: int = CHURN_DAYS,
    null_is_churn: bool = True,
) -> DataFrame:
    """Label customers using all of their orders, regardless of status."""
    labelled = with_activity(customers, orders, as_of, churn_days, null_is_churn)
    return labelled.select(KEY, "country", "total_orders", "last_order_date", LABEL)


def customer_features(
    customers: DataFrame, orders: DataFrame, as_of: date, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Build the raw feature table from completed orders, with one labelled row per customer."""
    return with_activity(customers, filter_status(orders), as_of, churn_days).select(
        KEY,
        "country",
        "signup_date",
        "marketing_opt_in",
        "total_orders",
        "avg_order_value",
        "days_since_last_order",
        LABEL,
    )


def build_forward_examples(
    customers: DataFrame,
    orders: DataFrame,
    window_starts: Sequence[date],
    churn_days: int = CHURN_DAYS,
) -> DataFrame:
    """Build features from before each ``window_start`` and labels from the next ``churn_days``.

    Returns one row per window start and customer with an earlier completed order, in one scan.
    The feature and label windows do not overlap, so recency cannot leak the label.
    """

    def build_example(start: date) -> Column:
        in_feature_window = F.col("order_date") < start_of_day(start)
        in_label_window = ~in_feature_window & (
            F.col("order_date") < start_of_day(start + timedelta(days=churn_days))
        )
        prior_total = F.when(in_feature_window, F.col("order_total"))
        prior_date = F.when(in_feature_window, F.col("order_date"))
        return F.struct(
            F.count_if(in_feature_window).alias("total_orders"),
            F.nvl(
                exact_mean(F.sum(prior_total), F.count(prior_total)), F.lit(0.0)
            ).alias("avg_order_value"),
            days_since(F.max(prior_date), start).alias("days_since_last_order"),
            (F.count_if(in_label_window) == 0).cast("int").alias(LABEL),
            F.lit(start).alias("window_start"),
        )

    last_window_end = start_of_day(max(window_starts) + timedelta(days=churn_days))
    completed_orders = filter_status(orders).where(
        F.col("order_date") < last_window_end
    )
    history = completed_orders.groupBy(KEY).agg(
        F.array(*map(build_example, window_starts)).alias("examples")
    )
    countries = encode_categories(customers.select(KEY, "country"), "country")
    examples = countries.join(history, KEY).select(
        KEY, "country_encoded", F.inline("examples")
    )
    return examples.where("total_orders > 0")


def with_prior_order_count(calls: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``known_orders``, the customer's completed order count strictly before ``logged_at``.

    A range join would pair all of a customer's calls with all of their orders, and a per-customer
    running total would put them in a single task. Instead, the running total is partitioned by
    customer and day, and seeded with the cumulative count from earlier days.
    """
    valid_orders = filter_status(orders).where(
        "order_date IS NOT NULL AND customer_id IS NOT NULL"
    )
    order_events = valid_orders.selectExpr(KEY, "order_date AS time", "1L AS orders")
    call_events = calls.select(
        KEY, F.col("logged_at").alias("time"), F.struct("*").alias("call")
    )
    events = call_events.unionByName(order_events, allowMissingColumns=True)
    events = events.withColumn("day", F.to_date("time")).na.fill({"orders": 0})

    daily_counts = events.groupBy(KEY, "day").agg(
        F.sum("orders").alias("own"), F.count("call").alias("calls")
    )
    prior_count = F.sum("own").over(Window.partitionBy(KEY).orderBy("day")) - F.col(
        "own"
    )
    seed_rows = (
        daily_counts.withColumn("orders", prior_count)
        .where("calls > 0")
        .select(KEY, "day", "orders")
    )

    min_date, max_date = call_events.select(
        F.min(F.to_date("time")), F.max(F.to_date("time"))
    ).first()
    events_in_range = events.where(F.col("day").between(min_date, max_date))
    # Seed rows have a null time and sort first. Calls sort before orders with the same timestamp.
    running_window = Window.partitionBy(KEY, "day").orderBy("time", "orders")
    running_totals = events_in_range.unionByName(
        seed_rows, allowMissingColumns=True
    ).withColumn("known_orders", F.sum("orders").over(running_window))
    return running_totals.where("call IS NOT NULL").select("call.*", "known_orders")


def monthly_snapshots(
    customers: DataFrame,
    orders: DataFrame,
    start: date,
    end: date,
    churn_days: int = CHURN_DAYS,
) -> DataFrame:
    """Snapshot every signed-up customer on the first of each month from ``start`` to ``end``.

    A snapshot includes only events strictly before its date. Signups and completed orders become
    changes that take effect at the next snapshot, and running totals are forward-filled until the
    customer's next change. Orders are therefore read once, and a customer never has more rows
    than there are snapshots.
    """
    start = start.replace(day=1)
    num_months = (end.year - start.year) * 12 + end.month - start.month + 1

    def next_snapshot_index(date_column: str) -> Column:
        """Return the index of the first snapshot after a date, or 0 if the date is null."""
        month_offset = (
            (F.year(date_column) - start.year) * 12 + F.month(date_column) - start.month
        )
        return F.greatest(month_offset + 1, F.lit(0)).alias("snapshot")

    signup_events = customers.select(
        KEY, next_snapshot_index("signup_date"), F.lit(True).alias("signed_up")
    )
    order_events = (
        filter_status(orders)
        .where("order_date IS NOT NULL")
        .select(
            KEY, next_snapshot_index("order_date"), F.to_date("order_date").alias("day")
        )
    )
    changes = (
        signup_events.unionByName(order_events, allowMissingColumns=True)
        .where(F.col("snapshot") < num_months)
        .groupBy(KEY, "snapshot")
        .agg(
            F.max("signed_up").alias("signed_up"),
            F.count("day").alias("orders"),
            F.max("day").alias("day"),
        )
    )
    running_window = Window.partitionBy(KEY).orderBy("snapshot")
    customer_states = changes.select(
        KEY,
        "snapshot",
        F.lead("snapshot", default=num_months)
        .over(running_window)
        .alias("next_change"),
        F.max("signed_up").over(running_window).alias("is_customer"),
        F.sum("orders").over(running_window).alias("total_orders"),
        F.max("day").over(running_window).alias("last_day"),
    ).where("is_customer")
    forward_filled = customer_states.withColumn(
        "month", F.expr("explode(sequence(snapshot, next_change - 1))")
    )
    as_of_day = F.add_months(F.lit(start), "month")
    days_inactive = days_since("last_day", as_of_day)
    return forward_filled.select(
        as_of_day.alias("as_of_day"),
        KEY,
        "total_orders",
        days_inactive.alias("days_since_last_order"),
        (F.isnull("last_day") | (days_inactive > churn_days)).cast("int").alias(LABEL),
    )
