"""Date and time expressions that are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.settings import DEFAULT_SIGNUP_MONTH, DEFAULT_SIGNUP_YEAR

# Spark's casts also accept "2024-1-5", "2024" and padded strings, so validate the format first.
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a timestamp without a time zone."""
    return F.lit(day).cast("timestamp_ntz")


def month_start(time_col: str) -> Column:
    """Truncate ``time_col`` to the first day of its month."""
    return F.trunc(F.to_date(time_col), "month")


def hour_start(time_col: str) -> Column:
    """Truncate to the hour. Avoids ``date_trunc``, which converts via the session time zone."""
    return F.timestamp_add(
        "HOUR", F.hour(time_col), F.to_date(time_col).cast("timestamp_ntz")
    )


def parse_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, or return null if it is invalid."""
    return F.when(text.rlike(rf"\A{DATE_PATTERN}\z"), text.try_cast("date"))


def signup_parts(signup_date: Column | str) -> list[Column]:
    """Return ``signup_year`` and ``signup_month``, using defaults if the date is null."""
    return [
        F.coalesce(F.year(signup_date), F.lit(DEFAULT_SIGNUP_YEAR)).alias(
            "signup_year"
        ),
        F.coalesce(F.month(signup_date), F.lit(DEFAULT_SIGNUP_MONTH)).alias(
            "signup_month"
        ),
    ]
