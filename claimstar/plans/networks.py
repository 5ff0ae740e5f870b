"""Reports on providers and procedures: shared members, members seen over time, shifts in billing, and procedures billed together."""

from __future__ import annotations

from math import ceil, log

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimstar.operators.joins import broadcast_if_small
from claimstar.sources.store import TableWrite, Warehouse

SKETCH_BITS = 16  # about 0.3% standard error of a distinct count


# --- members seen ------------------------------------------------------------------------------


def store_seen_members(wh: Warehouse, claims: DataFrame, providers: DataFrame, load_id: str) -> None:
    """Publish one mergeable summary of the members seen per service day and specialty, once per ``load_id``."""
    if wh.step_commits(load_id, "seen_members"):
        return
    specialties = broadcast_if_small(providers.groupBy("provider_id").agg(F.max("specialty").alias("specialty")))
    seen = claims.select("service_date", "provider_id", "member_id").join(specialties, "provider_id", "left")
    days = seen.groupBy("service_date", "specialty").agg(F.hll_sketch_agg("member_id", F.lit(SKETCH_BITS)).alias("members"))
    wh.publish(load_id, "seen_members", [TableWrite("seen_members", days)])


def members_seen_in_period(days: DataFrame, lengths: tuple[int, ...] = (1, 3, 12)) -> DataFrame:
    """Estimated members seen per specialty in the periods of so many calendar months that end with each month of ``days``."""
    merged = F.hll_union_agg("members").alias("members")
    months = days.groupBy(F.trunc("service_date", "month").alias("month"), "specialty").agg(merged)
    last = months.agg(F.max("month").alias("last"))
    # A month takes part in every period that ends with it or up to its length later.
    periods = F.explode(F.array(*[F.struct(F.lit(n).alias("months"), F.lit(k).alias("later")) for n in lengths for k in range(n)])).alias("p")
    ends = months.select("month", "specialty", "members", periods).crossJoin(F.broadcast(last)).withColumn("end", F.add_months("month", F.col("p.later")))
    ends = ends.where("end <= last").groupBy("end", F.col("p.months").alias("months"), "specialty").agg(merged)
    return ends.select(
        F.add_months("end", 1 - F.col("months")).alias("period_start"), F.last_day("end").alias("period_end"),
        "specialty", F.hll_sketch_estimate("members").alias("members"),
    )


# --- central providers -------------------------------------------------------------------------


def central_providers(claims: DataFrame, follow: float = 0.85, tolerance: float = 1e-9) -> DataFrame:
    """Providers by their share of an endless walk from provider to shared member to provider, which starts anew with chance 1 - ``follow``.

    The shares solve a linear system whose eigenvalues lie between 1 - ``follow`` and 1, so a
    Chebyshev iteration reaches ``tolerance`` in a fixed number of steps, far fewer than the walk
    itself would take. A step sums over each member's few providers, then over each provider's
    members, the latter in parts before they are shuffled, so a provider with very many members
    never meets in one task.
    """
    pairs = claims.where("provider_id IS NOT NULL AND member_id IS NOT NULL").select("member_id", "provider_id").distinct()
    pairs = pairs.withColumn("providers", F.count(F.lit(1)).over(Window.partitionBy("member_id"))).checkpoint(eager=True)
    state = pairs.groupBy("provider_id").agg(F.count(F.lit(1)).alias("member_count"), F.count_if(F.col("providers") > 1).alias("shared_members"))
    count = state.count()
    centre, radius = 1 - follow / 2, follow / 2
    start = F.lit((1 - follow) / max(count, 1))
    state = state.select("*", F.lit(0.0).alias("x"), start.alias("rest"), (start / centre).alias("step")).checkpoint(eager=True)
    fall = centre / radius - ((centre / radius) ** 2 - 1) ** 0.5  # of the error in each step
    rho = radius / centre
    for _ in range(ceil(log(tolerance) / log(fall))):
        share = broadcast_if_small(state.select("provider_id", (F.col("step") / F.col("member_count")).alias("share")))
        met = pairs.join(share, "provider_id").withColumn("met", F.sum("share").over(Window.partitionBy("member_id")) / F.col("providers"))
        reached = met.groupBy("provider_id").agg((F.sum("met") * follow).alias("reached"))
        after = 1 / (2 * centre / radius - rho)
        rest = F.col("rest") - F.col("step") + F.col("reached")
        state = state.join(reached, "provider_id").select(
            "provider_id", "member_count", "shared_members", (F.col("x") + F.col("step")).alias("x"), rest.alias("rest"),
            (F.col("step") * (after * rho) + rest * (2 * after / radius)).alias("step"),
        ).checkpoint(eager=True)
        rho = after
    total = state.agg(F.sum("x")).first()[0] or 1.0
    return state.select("provider_id", "member_count", "shared_members", (F.col("x") / total).alias("centrality"))


# --- shifts in billing -------------------------------------------------------------------------


def provider_billing_shifts(claims: DataFrame, slack: float = 0.5, alarm: float = 5.0) -> DataFrame:
    """Periods in which a provider's billed amount per day stays above its mean by more than chance (a cumulative sum chart).

    The excess adds up what each day lies over the mean plus ``slack`` deviations and starts again
    at zero when it would fall below. That is the plain running sum less its lowest value so far, so
    no day waits for the one before it.
    """
    days = claims.groupBy("provider_id", "service_date").agg(F.sum("total_billed").cast("double").alias("billed"))
    usual = days.groupBy("provider_id").agg(F.avg("billed").alias("mean"), F.stddev_pop("billed").alias("deviation"))
    days = days.join(broadcast_if_small(usual.where("deviation > 0")), "provider_id")
    in_order = Window.partitionBy("provider_id").orderBy("service_date").rowsBetween(Window.unboundedPreceding, 0)
    over = F.col("billed") - F.col("mean") - F.col("deviation") * slack
    days = days.withColumn("sum", F.sum(over).over(in_order))
    days = days.withColumn("excess", F.col("sum") - F.least(F.min("sum").over(in_order), F.lit(0.0)))
    days = days.withColumn("run", F.sum((F.col("excess") <= 0).cast("int")).over(in_order))
    alarmed = F.col("excess") > alarm * F.col("deviation")
    runs = days.where("excess > 0").groupBy("provider_id", "run").agg(
        F.min("service_date").alias("shift_start"),
        F.min(F.when(alarmed, F.col("service_date"))).alias("detected_on"),
        F.max("service_date").alias("shift_end"),
        F.max(F.col("excess") / F.col("deviation")).alias("peak"),
    )
    return runs.where("detected_on IS NOT NULL").drop("run")


# --- procedures billed together ----------------------------------------------------------------


def procedures_billed_together(claim_lines: DataFrame, least_share: int = 1000, least_claims: int = 5) -> DataFrame:
    """Sets of procedures found together on at least one in ``least_share`` claims and on ``least_claims``, of any size."""
    baskets = claim_lines.where("procedure_code IS NOT NULL").groupBy("claim_id").agg(F.collect_set("procedure_code").alias("items"))
    baskets = baskets.select("items").checkpoint(eager=True)
    claims = baskets.count()
    least = max(-(-claims // least_share), least_claims)
    # Half a claim below the limit, so that rounding can't lose a set.
    found = FPGrowth(itemsCol="items", minSupport=min((least - 0.5) / max(claims, 1), 1.0)).fit(baskets).freqItemsets
    found = found.where(F.col("freq") >= least).select(F.sort_array("items").alias("codes"), "freq").checkpoint(eager=True)
    # Each single code is on one in least_share claims, so there are at most that many times the codes of a claim.
    singles = F.broadcast(found.where("size(codes) = 1").select(F.col("codes")[0].alias("code"), (F.col("freq") / claims).alias("share")))
    sets = found.where("size(codes) > 1").select("codes", "freq", F.explode("codes").alias("code")).join(singles, "code")
    sets = sets.groupBy("codes", "freq").agg(F.product("share").alias("chance"))
    support = F.col("freq") / claims
    return sets.select(
        F.array_join("codes", ",").alias("procedure_codes"), F.size("codes").alias("code_count"), F.col("freq").alias("claim_count"),
        support.alias("support"), (support / F.col("chance")).alias("lift"),
    )
