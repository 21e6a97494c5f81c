"""Calendar attributes of a date column, as used by the date dimension.

Conventions: month_name is the full English name ("January"), day_name the
three-letter English abbreviation ("Mon"), and weekend days are Saturday and
Sunday.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CALENDAR_COLUMNS = ["full_date", "year", "month", "day", "month_name", "day_name", "is_weekend", "quarter"]


def day_name(date: Column) -> Column:
    """Three-letter English day name."""
    return F.date_format(date, "EEE")


def is_weekend(date: Column) -> Column:
    # dayofweek: 1 = Sunday ... 7 = Saturday
    """True on Saturday and Sunday."""
    return F.dayofweek(date).isin(1, 7)


def calendar_columns(date: Column) -> list[Column]:
    """The eight calendar columns derived from ``date``."""
    return [
        date.alias("full_date"),
        F.year(date).alias("year"),
        F.month(date).alias("month"),
        F.dayofmonth(date).alias("day"),
        F.date_format(date, "MMMM").alias("month_name"),
        day_name(date).alias("day_name"),
        is_weekend(date).alias("is_weekend"),
        F.quarter(date).alias("quarter"),
    ]
