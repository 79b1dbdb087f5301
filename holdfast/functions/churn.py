"""The inactivity rule used for all churn labels."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.dates import start_of_day
from holdfast.settings import CHURN_DAYS


def churn_cutoff(as_of: date, days: int = CHURN_DAYS) -> Column:
    """Return the earliest timestamp at which an order still counts as recent."""
    return start_of_day(as_of - timedelta(days=days))


def churn_flag(
    last_order: Column | str,
    as_of: date,
    days: int = CHURN_DAYS,
    null_is_churn: bool = True,
) -> Column:
    """Return 1 if the last order precedes the cutoff, else 0. Nulls map to ``null_is_churn``."""
    order_ts = F.col(last_order) if isinstance(last_order, str) else last_order
    return F.coalesce(order_ts < churn_cutoff(as_of, days), F.lit(null_is_churn)).cast(
        "int"
    )


def days_since(last_order: Column | str, as_of: date | Column) -> Column:
    """Return calendar days from the last order to ``as_of``, or 0 if there is no order."""
    return F.coalesce(F.datediff(F.lit(as_of), F.to_date(last_order)), F.lit(0))
