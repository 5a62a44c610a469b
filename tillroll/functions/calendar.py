"""Calendar parts of the date dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.cells import as_column, date_key


def calendar_columns(full_date: Column | str) -> list[Column]:
    """date_key, full_date, year, quarter, month, month_name, week, day_of_week, day_name.

    The week is the ISO-8601 week number while the year stays the calendar
    year (2011-01-02 is year 2011, week 52).  Weekdays count from Monday = 0.
    Month and day names are written out in English.
    """
    d = as_column(full_date)
    return [
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.weekofyear(d).alias("week"),
        F.weekday(d).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
    ]
