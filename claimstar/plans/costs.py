"""Cost studies on the extract: spend per member month, provider prices, claims still to be paid.

They read the source tables and need no warehouse, so every claim counts, also
those that a load would reject.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from claimstar.functions.columns import round_div, year_month

TOTAL = DecimalType(22, 2)


def plan_coverage(history: DataFrame) -> DataFrame:
    """(member_id, plan_id, start, stop): the days each plan-history row covers, never two rows on one day.

    A row ends with its end date or the day before the member's next row. Of rows
    that start on the same day only the last one, by id, covers any day.
    """
    following = F.lead("effective_date").over(Window.partitionBy("member_id").orderBy("effective_date", "member_plan_id"))
    return history.select(
        "member_id",
        "plan_id",
        F.col("effective_date").alias("start"),
        F.coalesce(F.least("end_date", F.date_sub(following, 1)), F.lit(dt.date(9999, 12, 31))).alias("stop"),
    ).where("start <= stop")


def cost_per_member_month(history: DataFrame, plan_types: DataFrame, claims: DataFrame) -> DataFrame:
    """Paid amount per covered member by plan type and month, over the months that have claims between them.

    Members count in a month when covered on its first day; a claim belongs to the
    plan that covers its member on the service date. Claims without coverage and
    unknown plans share the null plan type. Claims are added up per member and day
    before they meet the coverage.
    """
    coverage = plan_coverage(history)
    first, last = claims.agg(F.trunc(F.min("service_date"), "month"), F.trunc(F.max("service_date"), "month")).first()
    first, last = F.lit(first).cast("date"), F.lit(last).cast("date")
    opening = F.greatest(F.trunc(F.add_months(F.date_sub("start", 1), 1), "month"), first)
    months = coverage.select("plan_id", opening.alias("from"), F.least("stop", last).alias("to")).where(last.isNotNull() & (F.col("from") <= F.col("to")))
    members = (
        months.select("plan_id", F.explode(F.expr("sequence(`from`, `to`, interval 1 month)")).alias("month"))
        .groupBy("plan_id", year_month("month").alias("year_month"))
        .agg(F.count(F.lit(1)).alias("member_months"))
    )
    days = claims.groupBy("member_id", "service_date").agg(F.count(F.lit(1)).alias("claims"), F.sum("total_paid").alias("paid"))
    covering = coverage.withColumnRenamed("member_id", "covered_id")
    covered = F.expr("member_id = covered_id AND service_date BETWEEN start AND stop")
    spend = (
        days.join(covering, covered, "left")
        .groupBy("plan_id", year_month("service_date").alias("year_month"))
        .agg(F.sum("claims").alias("claims"), F.sum("paid").alias("paid"))
    )
    total = lambda name: F.coalesce(F.sum(name), F.lit(0))
    return (
        members.unionByName(spend, allowMissingColumns=True)
        .join(plan_types.select("plan_id", "plan_type"), "plan_id", "left")
        .groupBy("plan_type", "year_month")
        .agg(
            total("member_months").cast("bigint").alias("member_months"),
            total("claims").cast("bigint").alias("claim_count"),
            total("paid").cast(TOTAL).alias("paid_amount"),
        )
        .withColumn("cost_per_member_month", round_div("paid_amount", "member_months", 2).cast(TOTAL))
    )


def provider_price_index(claim_lines: DataFrame, claims: DataFrame) -> DataFrame:
    """Allowed amount of each provider against the same units at the average price of all providers.

    Lines without a procedure, units or header stay out. Lines are added up per
    provider and procedure first, so the window over a procedure holds a row per provider.
    """
    lines = claim_lines.where("procedure_code IS NOT NULL AND units > 0").select("claim_id", "procedure_code", "units", "allowed_amount")
    sold = (
        lines.join(claims.select("claim_id", "provider_id"), "claim_id")
        .groupBy("provider_id", "procedure_code")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("units").alias("units"), F.sum("allowed_amount").alias("allowed"))
    )
    market = Window.partitionBy("procedure_code")
    amount = lambda c: c.cast("double")
    price = amount(F.sum("allowed").over(market)) / amount(F.sum("units").over(market))
    priced = sold.withColumn("expected", amount(F.col("units")) * price)
    return (
        priced.groupBy("provider_id")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("allowed").cast(TOTAL).alias("allowed_amount"),
            F.sum("expected").alias("expected_amount"),
        )
        .withColumn("price_index", F.when(F.col("expected_amount") != 0, amount(F.col("allowed_amount")) / F.col("expected_amount")))
    )


def _month_number(day: str | Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def estimate_unpaid_claims(claims: DataFrame, valued_on: dt.date) -> DataFrame:
    """What each service month will still cost, by the chain-ladder method.

    Paid amounts form a triangle of service month and processing lag. The growth
    from one lag to the next, over all months old enough to show both, is applied
    to the months that have not reached it. Everything after the first grouping
    has one row per pair of months.
    """
    known = claims.where((F.col("service_date") <= F.lit(valued_on)) & (F.col("processed_date") <= F.lit(valued_on)))
    age = F.lit(valued_on.year * 12 + valued_on.month - 1) - F.col("month")
    triangle = (
        known.groupBy(
            _month_number("service_date").alias("month"),
            F.greatest(_month_number("processed_date") - _month_number("service_date"), F.lit(0)).alias("lag"),
        )
        .agg(F.sum("total_paid").alias("paid"))
        .withColumn("age", age)
    )
    steps = triangle.where("age > 0").withColumn("step", F.explode(F.expr("sequence(0, age - 1)")))
    before = F.coalesce(F.sum(F.when(F.col("lag") <= F.col("step"), F.col("paid"))), F.lit(0)).cast("double")
    after = F.coalesce(F.sum(F.when(F.col("lag") <= F.col("step") + 1, F.col("paid"))), F.lit(0)).cast("double")
    factors = steps.groupBy("step").agg(F.when(before == 0, F.lit(1.0)).otherwise(after / before).alias("factor"))
    growth = factors.select(F.col("step").alias("age"), F.product("factor").over(Window.orderBy(F.desc("step"))).alias("growth"))
    months = triangle.groupBy("month", "age").agg(F.sum("paid").cast(TOTAL).alias("paid_to_date"))
    estimated = F.col("paid_to_date").cast("double") * F.coalesce("growth", F.lit(1.0))
    return months.join(growth, "age", "left").select(
        F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1).alias("service_month"),
        "paid_to_date",
        estimated.alias("estimated_total"),
        F.round(estimated - F.col("paid_to_date").cast("double"), 2).alias("estimated_unpaid"),
    )
