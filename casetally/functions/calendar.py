"""Date, week and month expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before ``date_col``."""
    return F.date_sub(date_col, F.weekday(date_col))


def month_start(date_col: Column | str) -> Column:
    """Truncate ``date_col`` to the first day of its month."""
    return F.trunc(date_col, "month")


def year_month(date_col: Column | str) -> Column:
    """Return the month of ``date_col`` as a sortable ``yyyyMM`` integer, such as 202003."""
    return F.year(date_col) * 100 + F.month(date_col)


def utc_date(timestamp_col: Column | str) -> Column:
    """Return the UTC date of ``timestamp_col``."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / SECONDS_PER_DAY).cast("int")
    )


def arrival_delay_days() -> Column:
    """Return the number of days from ``report_date`` to the UTC date of ``received_at``."""
    return F.datediff(utc_date("received_at"), "report_date")
