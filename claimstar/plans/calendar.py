"""The calendar dimension (``dim_date``): one row per day with its parts and US holidays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, ShortType, StringType

from claimstar.functions.columns import date_key
from claimstar.sources.schemas import DIM_DATE

CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)

# Fixed-date US holidays flagged in the calendar: (month, day, name). No observed-day shift.
US_HOLIDAYS = [
    (1, 1, "New Years Day"),
    (7, 4, "Independence Day"),
    (12, 25, "Christmas"),
]


def calendar_days(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Every day from ``start`` to ``end`` with its calendar attributes (holidays unflagged)."""
    n = (end - start).days + 1
    d = F.col("full_date")
    iso_dow = (F.weekday(d) + 1).cast(ShortType())  # Monday = 1 ... Sunday = 7
    days = spark.range(n).select(F.date_add(F.lit(start), F.col("id").cast(IntegerType())).alias("full_date"))
    return days.select(
        date_key(d).alias("date_key"),
        d,
        iso_dow.alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofmonth(d).cast(ShortType()).alias("day_of_month"),
        F.dayofyear(d).cast(ShortType()).alias("day_of_year"),
        F.weekofyear(d).cast(ShortType()).alias("week_of_year"),
        F.month(d).cast(ShortType()).alias("month_number"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_short"),
        F.quarter(d).cast(ShortType()).alias("quarter_number"),
        F.concat(F.lit("Q"), F.quarter(d).cast(StringType())).alias("quarter_name"),
        F.year(d).cast(IntegerType()).alias("year_number"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        iso_dow.isin(6, 7).alias("is_weekend"),
        F.lit(False).cast(BooleanType()).alias("is_us_holiday"),
        F.lit(None).cast(StringType()).alias("holiday_name"),
    )


def mark_holidays(calendar: DataFrame, rules=US_HOLIDAYS) -> DataFrame:
    """Flag the fixed-date holidays and name them."""
    name = F.lit(None).cast(StringType())
    for month, day, label in reversed(rules):
        name = F.when((F.col("month_number") == month) & (F.col("day_of_month") == day), F.lit(label)).otherwise(name)
    return calendar.withColumn("holiday_name", F.coalesce(name, F.col("holiday_name"))).withColumn(
        "is_us_holiday", F.col("is_us_holiday") | name.isNotNull()
    )


def build_dim_date(
    spark: SparkSession,
    existing: DataFrame | None = None,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
) -> tuple[DataFrame, DataFrame]:
    """Insert the days of ``start..end`` missing from ``existing`` and flag holidays.

    Returns ``(full calendar, inserted days)``; existing days are kept as they are.
    """
    days = calendar_days(spark, start, end)
    if existing is None:
        inserted = days
        full = days
    else:
        inserted = days.join(existing.select("date_key"), "date_key", "left_anti")
        full = existing.select(*DIM_DATE.fieldNames()).unionByName(inserted)
    return mark_holidays(full).select(*DIM_DATE.fieldNames()), inserted
