"""Reports on single members: profile, episodes of care, own payments, length of stay on a plan, expected cost, and a release without identities.

A member's claims are summed up by day or year before anything is ordered, so that a
member with very many claims never fills a task.
"""

from __future__ import annotations

import datetime as dt
import secrets
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimstar.operators.joins import broadcast_if_small
from claimstar.operators.lookup import point_in_time_lookup
from claimstar.operators.scd import latest_per_key, versions_from_history

MONEY = "decimal(22,2)"


def care_episodes(claims: DataFrame, max_gap: int = 30) -> DataFrame:
    """Each member's claims joined while no more than ``max_gap`` days lie between one service date and the next."""
    days = claims.groupBy("member_id", "service_date").agg(
        F.count(F.lit(1)).alias("claims"),
        F.collect_set("provider_id").alias("providers"),
        F.sum("total_billed").alias("billed"),
        F.sum("total_paid").alias("paid"),
    )
    in_order = Window.partitionBy("member_id").orderBy("service_date")
    starts = F.coalesce(F.date_diff("service_date", F.lag("service_date").over(in_order)) > max_gap, F.lit(True))
    episodes = days.withColumn("starts", starts.cast("int")).withColumn("episode", F.sum("starts").over(in_order))
    return (
        episodes.groupBy("member_id", "episode")
        .agg(
            F.min("service_date").alias("episode_start"),
            F.max("service_date").alias("episode_end"),
            F.sum("claims").alias("claim_count"),
            F.size(F.array_distinct(F.flatten(F.collect_list("providers")))).cast("long").alias("provider_count"),
            F.sum("billed").cast(MONEY).alias("total_billed"),
            F.sum("paid").cast(MONEY).alias("total_paid"),
        )
        .drop("episode")
    )


def plan_change_survival(history: DataFrame, plans: DataFrame, observed_until: dt.date) -> DataFrame:
    """Share of stays on a plan of each type that have not ended in a change after so many days (Kaplan-Meier).

    Stays that go on when observation ends count as being at risk until then, not as changes.
    """
    seen = history.where(F.col("effective_date") <= F.lit(observed_until))
    in_order = Window.partitionBy("member_id").orderBy("effective_date", "member_plan_id")
    before = seen.withColumn("previous", F.lag("plan_id").over(in_order)).withColumn("place", F.row_number().over(in_order))
    stays = before.where((F.col("place") == 1) | ~F.col("plan_id").eqNullSafe(F.col("previous")))
    until = F.lead("effective_date").over(in_order)
    stays = stays.select("plan_id", until.isNotNull().alias("changed"), F.date_diff(F.coalesce(until, F.lit(observed_until)), "effective_date").alias("days"))
    types = broadcast_if_small(plans.groupBy("plan_id").agg(F.max("plan_type").alias("plan_type")))
    lengths = stays.join(types, "plan_id", "left").groupBy("plan_type", "days").agg(
        F.count(F.lit(1)).alias("stays"), F.count_if("changed").alias("changes")
    )
    # One row per type and length in days from here on.
    by_type = Window.partitionBy("plan_type")
    longer = by_type.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    curve = lengths.withColumn("at_risk", F.sum("stays").over(longer)).where("changes > 0")
    staying = F.product(1 - F.col("changes") / F.col("at_risk")).over(by_type.orderBy("days").rowsBetween(Window.unboundedPreceding, 0))
    return curve.select("plan_type", "days", "at_risk", "changes", staying.alias("share_staying"))


def member_360(members: DataFrame, history: DataFrame, claims: DataFrame, claim_lines: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per member: plan at ``as_of``, use and cost of care, main provider and main diagnosis category."""
    plan = latest_per_key(
        history.where(F.col("effective_date") <= F.lit(as_of)).select("member_id", "plan_id", "effective_date", "member_plan_id"),
        "member_id", ["effective_date", "member_plan_id"],
    ).select("member_id", "plan_id", F.col("effective_date").alias("plan_since"))
    # By member and provider first: one aggregate then serves the sums and the number of providers.
    visits = claims.groupBy("member_id", "provider_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("claim_status") == "Denied").alias("denied"),
        F.min("service_date").alias("first"),
        F.max("service_date").alias("last"),
        F.sum("total_paid").alias("paid"),
        F.sum("member_liability").alias("own"),
    )
    use = visits.groupBy("member_id").agg(
        F.sum("n").alias("claim_count"),
        F.sum("denied").alias("denied_count"),
        F.count("provider_id").alias("provider_count"),
        F.min("first").alias("first_service"),
        F.max("last").alias("last_service"),
        F.sum("paid").cast(MONEY).alias("total_paid"),
        F.sum("own").cast(MONEY).alias("member_liability"),
        F.min_by("provider_id", F.when(F.col("provider_id").isNotNull(), F.struct(-F.col("n"), "provider_id"))).alias("main_provider_id"),
    )
    coded = claim_lines.where("diagnosis_code IS NOT NULL").select("claim_id", F.substring("diagnosis_code", 1, 3).alias("category"))
    coded = coded.groupBy("claim_id", "category").agg(F.count(F.lit(1)).alias("n")).join(claims.select("claim_id", "member_id"), "claim_id")
    coded = coded.groupBy("member_id", "category").agg(F.sum("n").alias("n"))
    diagnosis = coded.groupBy("member_id").agg(F.min_by("category", F.struct(-F.col("n"), "category")).alias("main_diagnosis"))
    rows = members.select("member_id")
    for part in (plan, use, diagnosis):
        rows = rows.join(part, "member_id", "left")
    zero = {"claim_count": 0, "denied_count": 0, "provider_count": 0, "total_paid": 0, "member_liability": 0}
    filled = {c: F.coalesce(F.col(c), F.lit(0).cast(rows.schema[c].dataType)) for c in zero}
    return rows.withColumns(filled).select(
        "member_id", "plan_id", "plan_since", "claim_count", "denied_count", "provider_count", "first_service",
        "last_service", "total_paid", "member_liability", "main_provider_id", "main_diagnosis",
    )


def member_out_of_pocket(claims: DataFrame, history: DataFrame, plans: DataFrame) -> DataFrame:
    """What members paid themselves per plan and year, when that met the plan's limits, and how far it went beyond."""
    versions = versions_from_history(history, "member_id", "effective_date", "member_plan_id", ["plan_id"])
    paid = claims.where("claim_status = 'Paid'").select("member_id", "service_date", "processed_date", "member_liability")
    paid = point_in_time_lookup(
        paid, versions, natural_key="member_id", on_date="service_date", take=["plan_id"], start="first_day", end="last_day"
    )
    row = ["member_id", "plan_id", "plan_year"]
    days = paid.withColumn("plan_year", F.year("service_date")).groupBy(*row, "processed_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("member_liability").alias("own")
    )
    limits = broadcast_if_small(
        plans.groupBy("plan_id").agg(F.max("annual_deductible").alias("deductible"), F.max("oop_max").alias("oop_max"))
    )
    so_far = F.sum("own").over(Window.partitionBy(*row).orderBy("processed_date"))
    days = days.withColumn("so_far", so_far).join(limits, "plan_id", "left")
    met = lambda limit: F.min(F.when(F.col("so_far") >= F.col(limit), F.col("processed_date")))
    years = days.groupBy(*row).agg(
        F.sum("n").alias("claim_count"),
        F.sum("own").cast(MONEY).alias("member_paid"),
        met("deductible").alias("deductible_met_on"),
        met("oop_max").alias("oop_max_met_on"),
        F.max("oop_max").alias("oop_max"),
    )
    over = F.when(F.col("oop_max").isNotNull(), F.greatest(F.col("member_paid") - F.col("oop_max"), F.lit(0)))
    return years.withColumn("over_oop_max", over.cast(MONEY)).drop("oop_max")


def deidentified_claims(members: DataFrame, claims: DataFrame, least: int = 11, secret: str | None = None) -> DataFrame:
    """Claims without member ids, whose members share their traits with at least ``least`` - 1 others.

    Members that stand out lose the zip area, then the state, then the birth year; those who still do are left out.
    A member's key can't be told from the id without ``secret``, which is drawn anew each time if not given.
    """
    secret = secret or secrets.token_hex(32)
    traits = ["birth_year", "gender", "state", "zip3"]
    left = members.select("member_id", F.year("date_of_birth").alias("birth_year"), "gender", "state", F.substring("zip_code", 1, 3).alias("zip3"))
    # Members with the same traits share their fate, so only the combinations are coarsened.
    groups = left.groupBy(*traits).agg(F.count(F.lit(1)).alias("n"))
    groups = groups.select(*traits, *[F.col(t).alias(f"_{t}") for t in traits], "n")
    kept = []
    for lost in ("zip3", "state", "birth_year", None):
        size = F.sum("n").over(Window.partitionBy(*[f"_{t}" for t in traits]))
        sized = groups.withColumn("size", size)
        kept.append(sized.where(F.col("size") >= least).drop("size"))
        if lost:
            null = F.lit(None).cast(groups.schema[f"_{lost}"].dataType)
            groups = sized.where(F.col("size") < least).drop("size").withColumn(f"_{lost}", null)
    coarse = broadcast_if_small(reduce(DataFrame.unionByName, kept).drop("n").select(*[F.col(t).alias(f"own_{t}") for t in traits], *[F.col(f"_{t}") for t in traits]))
    same = reduce(Column.__and__, [F.col(t).eqNullSafe(F.col(f"own_{t}")) for t in traits])
    people = left.join(coarse, same).select("member_id", *[F.col(f"_{t}").alias(t) for t in traits])
    return claims.join(people, "member_id").select(
        F.sha2(F.concat_ws("|", F.lit(secret), "member_id"), 256).alias("person_key"), *traits, F.year("service_date").alias("service_year"),
        "claim_type", "claim_status", "total_billed", "total_allowed", "total_paid",
    )


# --- expected cost ---------------------------------------------------------------------------

FEATURES = ["one", "cost", "recent_cost", "visits", "recent_visits", "tenure", "age"]


def _cost_features(members: DataFrame, claims: DataFrame, day: dt.date) -> DataFrame:
    """Whole-number features of every member enrolled before ``day``, from claims that were known by then."""
    known = claims.where((F.col("service_date") < F.lit(day)) & (F.col("processed_date") < F.lit(day)))
    recent = F.col("service_date") >= F.add_months(F.lit(day), -12)
    cost = F.col("total_paid").cast("decimal(22,2)")
    use = known.groupBy("member_id").agg(
        F.sum(cost).alias("cost"), F.sum(F.when(recent, cost)).alias("recent_cost"),
        F.count(F.lit(1)).alias("visits"), F.count_if(recent).alias("recent_visits"),
    )
    rows = members.where(F.col("enrollment_date") < F.lit(day)).join(use, "member_id", "left")
    whole = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    years = F.coalesce(F.date_diff(F.lit(day), "date_of_birth"), F.lit(0)) / 365
    return rows.select(
        "member_id", F.lit(1).cast("long").alias("one"), *[whole(c).alias(c) for c in FEATURES[1:5]],
        F.least(F.date_diff(F.lit(day), "enrollment_date"), F.lit(1500)).cast("long").alias("tenure"),
        F.greatest(F.least(F.floor(years), F.lit(110)), F.lit(0)).cast("long").alias("age"),
    )


def _paid_within(claims: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    within = claims.where((F.col("service_date") >= F.lit(start)) & (F.col("service_date") < F.lit(end)))
    return within.groupBy("member_id").agg(F.sum("total_paid").cast(MONEY).alias("paid"))


def _fit(rows: DataFrame, features: Sequence[str], target: str, ridge: float = 1e-6) -> list[float]:
    """Least-squares weights. The products are summed as whole numbers, so they never depend on the order of the rows."""
    columns = [*features, target]
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    whole = {c: F.col(c).cast("decimal(18,0)") for c in columns}
    sums = rows.agg(*[F.sum(whole[a] * whole[b]).alias(f"{a}*{b}") for a, b in pairs]).first()
    at = {p: float(s or 0) for p, s in zip(pairs, sums)} | {p[::-1]: float(s or 0) for p, s in zip(pairs, sums)}
    scale = np.array([max(at[c, c], 1.0) ** 0.5 for c in features])
    products = np.array([[at[a, b] for b in features] for a in features]) / np.outer(scale, scale)
    weights = np.linalg.solve(products + ridge * np.eye(len(features)), np.array([at[a, target] for a in features]) / scale) / scale
    return weights.tolist()


def forecast_member_cost(members: DataFrame, claims: DataFrame, day: dt.date) -> DataFrame:
    """Each member's expected and actual paid amount for the twelve months from ``day``.

    The regression learns from the twelve months before, with what was known at their start,
    and from no claim serviced or processed on ``day`` or later.
    """
    year_before, year_after = day.replace(year=day.year - 1), day.replace(year=day.year + 1)
    known = claims.where((F.col("service_date") < F.lit(day)) & (F.col("processed_date") < F.lit(day)))
    past = _cost_features(members, known, year_before).join(_paid_within(known, year_before, day), "member_id", "left")
    weights = _fit(past.withColumn("paid", F.coalesce("paid", F.lit(0))), FEATURES, "paid")
    predicted = reduce(Column.__add__, [F.col(c) * F.lit(w) for c, w in zip(FEATURES, weights)])
    rows = _cost_features(members, claims, day).join(_paid_within(claims, day, year_after), "member_id", "left")
    return rows.select(
        "member_id", F.greatest(predicted, F.lit(0.0)).alias("predicted_paid"), F.coalesce("paid", F.lit(0)).cast(MONEY).alias("actual_paid")
    )
