"""Calendar parts of a date, with the conventions of the calendar dimension.

Weekdays count from 0 for Sunday; weeks are ISO-8601 while the year stays the calendar
year; month and weekday names are full English names padded with blanks to 9 characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NAME_WIDTH = 9


def weekday_number(day: Column) -> Column:
    """0 for Sunday through 6 for Saturday."""
    return (F.dayofweek(day) - 1).cast("int")


def padded_name(day: Column, pattern: str) -> Column:
    return F.rpad(F.date_format(day, pattern), NAME_WIDTH, " ")


def date_parts(day: Column) -> list[Column]:
    """The calendar dimension's columns for ``day``, in table order after ``full_date``."""
    return [
        F.year(day).cast("int").alias("year"),
        F.month(day).cast("int").alias("month"),
        padded_name(day, "MMMM").alias("month_name"),
        F.dayofmonth(day).cast("int").alias("day_of_month"),
        weekday_number(day).alias("day_of_week_number"),
        padded_name(day, "EEEE").alias("day_of_week_name"),
        F.quarter(day).cast("int").alias("quarter_of_year"),
        F.weekofyear(day).cast("int").alias("week_of_year"),
        F.dayofyear(day).cast("int").alias("day_of_year"),
    ]

