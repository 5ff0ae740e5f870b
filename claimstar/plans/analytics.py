"""Analytical queries over the claims warehouse.

Conventions shared by all queries:

* ``as_of`` fixes the reporting year Y (it replaces the wall clock);
* "Paid" means ``claim_status = 'Paid'`` exactly; status text is never cleaned;
* dimension attributes come from the version a fact points to, except where a
  query says "current";
* ratios are exact decimal quotients rounded half away from zero
  (:func:`claimstar.functions.columns.round_div`).

Plans follow the same shape: prune fact partitions by service year, reduce the
fact rows to the grouping keys they need *before* joining dimensions
(group-key reduction), join small dimensions by broadcast after a size check,
and leave unpartitioned windows only on small aggregated results.
"""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, IntegerType, LongType

from claimstar.functions.columns import round_div, round_div_long, year_month
from claimstar.sources.store import Warehouse

PAID = "Paid"
DENIED = "Denied"
ALERT_FLAG = "ALERT: >$1M YTD"

# Type of a sum of money columns: Spark widens decimal(12,2) sums to decimal(22,2).
SUM_MONEY = DecimalType(22, 2)


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar month arithmetic; a day past the target month's end becomes its last day."""
    index = day.year * 12 + day.month - 1 + months
    year, month = divmod(index, 12)
    month += 1
    last = (dt.date(year + (month == 12), month % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(year, month, min(day.day, last))


def _paid(df: DataFrame) -> DataFrame:
    return df.where(F.col("claim_status") == PAID)


# --- top providers year over year --------------------------------------------------------


def top_providers_yoy(wh: Warehouse, as_of: dt.date, n: int = 20) -> DataFrame:
    """Top ``n`` provider names by paid amount in year Y against the whole year Y-1.

    Sums per (name, specialty, year); each Y group is left-joined to the Y-1 groups
    with the same name only. Ties at the cut are broken by name, specialty, prior
    paid. Ranks are taken on the kept rows, which equals the rank over all rows
    because every row that outranks a kept row is kept as well.
    """
    y = as_of.year
    per_key = (
        _paid(wh.table("fact_claim", years=[y - 1, y]))
        .where(F.year("service_date").isin(y - 1, y))
        .groupBy("provider_key", F.year("service_date").alias("yr"))
        .agg(F.sum("total_paid").alias("paid"))
    )
    providers = wh.dimension("dim_provider", "provider_key", "provider_name", "specialty")
    per_name = (
        per_key.join(providers, "provider_key")
        .groupBy("provider_name", "specialty", "yr")
        .agg(F.sum("paid").cast(SUM_MONEY).alias("paid"))
    )
    cy = per_name.where(F.col("yr") == y).select("provider_name", "specialty", F.col("paid").alias("cy_paid"))
    py = per_name.where(F.col("yr") == y - 1).select(
        F.col("provider_name").alias("_py_name"), F.col("paid").alias("py_paid")
    )
    joined = cy.join(py, cy["provider_name"] == py["_py_name"], "left").drop("_py_name")
    order = [
        F.col("cy_paid").desc(),
        F.col("provider_name").asc_nulls_first(),
        F.col("specialty").asc_nulls_first(),
        F.col("py_paid").asc_nulls_first(),
    ]
    top = joined.orderBy(*order).limit(n)
    diff = (F.col("cy_paid") - F.coalesce(F.col("py_paid"), F.lit(decimal.Decimal("0.00")))).cast(DecimalType(23, 2))
    result = top.select(
        "provider_name",
        "specialty",
        "cy_paid",
        "py_paid",
        diff.alias("yoy_diff"),
        round_div(diff, F.col("py_paid"), 1, num_scale=2, den_scale=2, factor=100)
        .cast(DecimalType(38, 1))
        .alias("yoy_pct"),
        F.rank().over(Window.orderBy(F.col("cy_paid").desc())).cast(IntegerType()).alias("rank_cy"),
    )
    return result.orderBy(*order)


# --- diagnosis category spend ------------------------------------------------------------


def diagnosis_category_spend(wh: Warehouse, as_of: dt.date, approx: bool = False) -> DataFrame:
    """Line spend in year Y by diagnosis category and chapter, any claim status.

    ``approx`` counts distinct claims with a HyperLogLog++ sketch (1% relative
    standard deviation) instead of an exact distinct aggregation.
    """
    y = as_of.year
    lines = wh.table("fact_claim_line", years=[y]).where(F.year("service_date") == y)
    diagnoses = wh.dimension("dim_diagnosis", "diagnosis_key", "diagnosis_category", "icd_chapter")
    distinct_claims = (
        F.approx_count_distinct("claim_id", 0.01) if approx else F.count_distinct("claim_id")
    ).cast(LongType())
    grouped = (
        lines.join(diagnoses, "diagnosis_key")
        .groupBy("diagnosis_category", "icd_chapter")
        .agg(
            distinct_claims.alias("claim_count"),
            F.sum("paid_amount").cast(SUM_MONEY).alias("total_paid"),
            F.count(F.lit(1)).alias("_lines"),
        )
    )
    return grouped.select(
        "diagnosis_category",
        "icd_chapter",
        "claim_count",
        "total_paid",
        round_div("total_paid", "_lines", 2).cast(DecimalType(16, 2)).alias("avg_paid_per_line"),
        F.rank().over(Window.orderBy(F.col("total_paid").desc())).cast(IntegerType()).alias("spend_rank"),
    ).orderBy(F.col("total_paid").desc(), "diagnosis_category", "icd_chapter")


# --- member utilization by plan ----------------------------------------------------------


def member_utilization_by_plan(wh: Warehouse, as_of: dt.date, approx: bool = False) -> DataFrame:
    """Claims per 1,000 members by plan type and service month from 1 January of Y.

    The member side counts distinct members whose *current* version starts in
    that month; a plan type or month without such members gives NULL.
    """
    y = as_of.year
    start = dt.date(y, 1, 1)
    facts = wh.table("fact_claim", min_year=y).where(F.col("service_date") >= F.lit(start))
    per_member_month = facts.groupBy("member_key", year_month("service_date").alias("year_month")).agg(
        F.count(F.lit(1)).alias("n")
    )
    members = wh.table("dim_member")
    claims_side = (
        per_member_month.join(members.select("member_key", "plan_type"), "member_key")
        .groupBy("plan_type", "year_month")
        .agg(F.sum("n").cast(LongType()).alias("claim_count"))
    )
    distinct_members = (
        F.approx_count_distinct("member_id", 0.01) if approx else F.count_distinct("member_id")
    ).cast(LongType())
    member_side = (
        members.where(F.col("is_current"))
        .groupBy(F.col("plan_type").alias("_pt"), year_month("effective_start").alias("_ym"))
        .agg(distinct_members.alias("member_count"))
    )
    joined = claims_side.join(
        member_side,
        (claims_side["plan_type"] == member_side["_pt"]) & (claims_side["year_month"] == member_side["_ym"]),
        "left",
    )
    return joined.select(
        "plan_type",
        "year_month",
        "claim_count",
        "member_count",
        round_div(F.col("claim_count"), F.col("member_count"), 1, num_scale=0, factor=1000)
        .cast(DecimalType(30, 1))
        .alias("claims_per_1000_members"),
    ).orderBy(F.col("year_month").asc_nulls_last(), F.col("plan_type").asc_nulls_last())


# --- denial rate by specialty ------------------------------------------------------------


def denial_rate_by_specialty(wh: Warehouse, as_of: dt.date, min_claims: int = 100) -> DataFrame:
    """Denials by provider specialty and claim type in year Y, for groups above ``min_claims``."""
    y = as_of.year
    denied = F.col("claim_status") == DENIED
    per_provider = (
        wh.table("fact_claim", years=[y])
        .where(F.year("service_date") == y)
        .groupBy("provider_key", "claim_type")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(denied).alias("d"),
            F.sum(F.when(denied, F.col("total_billed"))).alias("db"),
        )
    )
    providers = wh.dimension("dim_provider", "provider_key", "specialty")
    grouped = (
        per_provider.join(providers, "provider_key")
        .groupBy("specialty", "claim_type")
        .agg(
            F.sum("n").cast(LongType()).alias("total_claims"),
            F.sum("d").cast(LongType()).alias("denied_claims"),
            F.coalesce(F.sum("db"), F.lit(decimal.Decimal("0.00"))).cast(SUM_MONEY).alias("denied_billed_amount"),
        )
        .where(F.col("total_claims") > min_claims)
    )
    return grouped.select(
        "specialty",
        "claim_type",
        "total_claims",
        "denied_claims",
        round_div("denied_claims", "total_claims", 2, num_scale=0, factor=100)
        .cast(DecimalType(25, 2))
        .alias("denial_rate_pct"),
        "denied_billed_amount",
    ).orderBy(F.col("denial_rate_pct").desc_nulls_first(), "specialty", "claim_type")


# --- network cost comparison -------------------------------------------------------------


def network_cost_comparison(wh: Warehouse, as_of: dt.date, approx: bool = False) -> DataFrame:
    """Paid claims per member per year, by the network status of the provider version,
    from year Y-1 on. A member counts under every status it was seen with."""
    y = as_of.year
    facts = _paid(wh.table("fact_claim", min_year=y - 1)).where(F.year("service_date") >= y - 1)
    reduced = facts.groupBy(
        F.year("service_date").cast(IntegerType()).alias("year_number"), "member_key", "provider_key"
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("total_paid").alias("paid"))
    providers = wh.dimension("dim_provider", "provider_key", "network_status")
    members = wh.table("dim_member").select("member_key", "member_id")
    distinct_members = (
        F.approx_count_distinct("member_id", 0.01) if approx else F.count_distinct("member_id")
    ).cast(LongType())
    grouped = (
        reduced.join(providers, "provider_key")
        .join(members, "member_key")
        .groupBy("year_number", "network_status")
        .agg(
            distinct_members.alias("unique_members"),
            F.sum("n").cast(LongType()).alias("claim_count"),
            F.sum("paid").cast(SUM_MONEY).alias("total_paid"),
        )
    )
    return grouped.select(
        "year_number",
        "network_status",
        "unique_members",
        "claim_count",
        "total_paid",
        round_div("total_paid", "unique_members", 2).cast(DecimalType(38, 2)).alias("paid_per_member_per_year"),
    ).orderBy("year_number", F.col("network_status").asc_nulls_last())


# --- monthly volume trend ----------------------------------------------------------------


def monthly_volume_trend(wh: Warehouse, as_of: dt.date, months: int = 24, window: int = 3) -> DataFrame:
    """Monthly claim count and paid amount since ``as_of`` minus ``months`` months, any
    status, with moving means over the current and ``window - 1`` preceding month rows."""
    start = add_months(as_of, -months)
    monthly = (
        wh.table("fact_claim", min_year=start.year)
        .where(F.col("service_date") >= F.lit(start))
        .groupBy(year_month("service_date").alias("year_month"))
        .agg(F.count(F.lit(1)).alias("claim_count"), F.sum("total_paid").cast(SUM_MONEY).alias("paid_amount"))
    )
    return rolling_months(monthly, window)


def rolling_months(monthly: DataFrame, window: int = 3) -> DataFrame:
    """Add moving means of ``claim_count`` and ``paid_amount`` over month rows.

    The frame is ``window`` rows, not calendar months: months without claims
    are not rows, and the first rows average fewer values. There is one row
    per month, so this window is small whatever the fact volume.
    """
    frame = Window.orderBy("year_month").rowsBetween(-(window - 1), 0)
    rolled = monthly.select(
        "year_month",
        "claim_count",
        "paid_amount",
        F.sum("claim_count").over(frame).alias("_sc"),
        F.sum("paid_amount").over(frame).alias("_sp"),
        F.count(F.lit(1)).over(frame).alias("_rows"),
    )
    return rolled.select(
        "year_month",
        F.col("claim_count").cast(LongType()).alias("claim_count"),
        F.col("paid_amount").cast(SUM_MONEY).alias("paid_amount"),
        round_div_long("_sc", "_rows").alias("rolling_3mo_claims"),
        round_div(F.col("_sp").cast(DecimalType(24, 2)), "_rows", 2).cast(SUM_MONEY).alias("rolling_3mo_paid"),
    ).orderBy("year_month")


# --- first-year cohorts ------------------------------------------------------------------


def cohort_first_year(wh: Warehouse, min_year: int = 2022, months: int = 12, approx: bool = False) -> DataFrame:
    """First-year claims per enrollment-year cohort of current members.

    Claims of any status and any of the member's versions count when the
    service date lies between enrollment and enrollment + ``months`` months,
    both inclusive. Members without such claims are left out. The median is
    exact and interpolated; ``approx`` uses ``percentile_approx`` (rank error
    below 0.01% of the cohort) instead.
    """
    dim = wh.table("dim_member")
    cohort_members = dim.where(F.col("is_current") & (F.year("enrollment_date") >= min_year)).select(
        "member_id", "enrollment_date"
    )
    # Every version key of an eligible member, with its enrollment window: a
    # dimension-sized join, so the fact side needs one join only.
    eligible_keys = dim.select("member_key", "member_id").join(cohort_members, "member_id")
    # Claims per member version and day first: a member with a huge number of claims
    # reaches the join as at most one row per service day.
    daily = (
        wh.table("fact_claim", min_year=min_year)
        .groupBy("member_key", "service_date")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    in_window = daily.join(eligible_keys, "member_key").where(
        (F.col("service_date") >= F.col("enrollment_date"))
        & (F.col("service_date") <= F.add_months(F.col("enrollment_date"), months))
    )
    per_member = in_window.groupBy("member_id", "enrollment_date").agg(F.sum("_n").alias("claims"))
    median = (
        F.percentile_approx("claims", 0.5, 10000).cast(DoubleType())
        if approx
        else F.median("claims").cast(DoubleType())
    )
    grouped = per_member.groupBy(F.trunc("enrollment_date", "year").alias("cohort_year")).agg(
        F.count(F.lit(1)).alias("cohort_size"),
        F.sum("claims").alias("_total"),
        median.alias("median_claims"),
    )
    return grouped.select(
        "cohort_year",
        F.col("cohort_size").cast(LongType()).alias("cohort_size"),
        round_div("_total", "cohort_size", 2, num_scale=0).cast(DecimalType(16, 2)).alias("avg_claims_first_year"),
        "median_claims",
    ).orderBy("cohort_year")


# --- provider year-to-date ---------------------------------------------------------------


def provider_ytd_cumulative(
    wh: Warehouse,
    as_of: dt.date,
    floor: decimal.Decimal = decimal.Decimal("150000.00"),
    alert: decimal.Decimal = decimal.Decimal("1000000.00"),
) -> DataFrame:
    """Daily paid amount and running year-to-date total per provider version in year Y.

    The running total restarts for each version; rows at or below ``floor`` are
    dropped and totals of at least ``alert`` are flagged. The window is
    partitioned by provider version, so no partition holds more than a year of days.
    """
    y = as_of.year
    daily = (
        _paid(wh.table("fact_claim", years=[y]))
        .where(F.year("service_date") == y)
        .groupBy("provider_key", "service_date")
        .agg(F.sum("total_paid").cast(SUM_MONEY).alias("daily_paid"))
    )
    running = Window.partitionBy("provider_key").orderBy("service_date").rowsBetween(Window.unboundedPreceding, 0)
    ytd = daily.withColumn("ytd_cumulative_paid", F.sum("daily_paid").over(running).cast(DecimalType(32, 2)))
    kept = ytd.where(F.col("ytd_cumulative_paid") > F.lit(floor))
    providers = wh.dimension("dim_provider", "provider_key", "provider_name", "specialty")
    return (
        kept.join(providers, "provider_key")
        .select(
            "provider_name",
            "specialty",
            F.col("service_date").alias("full_date"),
            "daily_paid",
            "ytd_cumulative_paid",
            F.when(F.col("ytd_cumulative_paid") >= F.lit(alert), F.lit(ALERT_FLAG)).alias("threshold_flag"),
        )
        .orderBy("provider_name", "full_date")
    )
