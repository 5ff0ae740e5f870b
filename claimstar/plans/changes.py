"""Claims that the source changes after they were loaded.

A refresh compares the loaded facts with the extract as it is now. New claims are loaded,
and changed ones replaced under their old key, in one publish.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimstar.functions.columns import differs, year_month
from claimstar.operators.lookup import EPOCH
from claimstar.plans.facts import HEADER_STAGE_COLUMNS, split_staged_claims, stage_claims, stored_stage
from claimstar.sources.store import TableWrite, Warehouse

MONEY = "decimal(22,2)"
# Columns that a fact takes from its claim as they are; the member and provider are compared by their versions.
TAKEN = [
    "service_date", "processed_date", "claim_type", "claim_status", "denial_reason", "total_billed", "total_allowed",
    "total_paid", "member_liability", "line_count",
]


def as_first_seen(claims: DataFrame, day: dt.date) -> DataFrame:
    """The claims processed by ``day`` as they stood then: those updated later were still pending and unpaid."""
    pending = F.to_date("updated_at") > F.col("processed_date")
    first = {"claim_status": F.lit("Pending"), "total_paid": F.lit(0), "member_liability": F.lit(0)}
    seen = claims.where(F.col("processed_date") <= F.lit(day))
    return seen.withColumns({c: F.when(pending, v).otherwise(F.col(c)).cast(claims.schema[c].dataType) for c, v in first.items()})


def _staged(dims: Warehouse, claims: DataFrame) -> DataFrame:
    return stage_claims(claims, dims.table("dim_member"), dims.table("dim_provider")).select(*HEADER_STAGE_COLUMNS)


def _split(wh: Warehouse, dims: Warehouse, staged: DataFrame, load_ts: dt.datetime):
    return split_staged_claims(
        stored_stage(staged, ["claim_id"]), wh.table("fact_claim"), dims.table("dim_date"), wh.table("dlq_claim_load"), load_ts, EPOCH,
        key_after=wh.max_key("fact_claim"), dlq_after=wh.max_key("dlq_claim_load"),
    )


def load_first_seen(wh: Warehouse, dims: Warehouse, claims: DataFrame, load_ts: dt.datetime) -> None:
    """Load ``claims`` into empty facts, once."""
    if not wh.step_commits("first seen", "fact_claim"):
        loaded = _split(wh, dims, _staged(dims, claims), load_ts)
        writes = [TableWrite("fact_claim", loaded.facts, "append"), TableWrite("dlq_claim_load", loaded.rejects, "append")]
        wh.publish("first seen", "fact_claim", writes, loaded.rows_written, loaded.rows_rejected)


def refresh_changed_claims(wh: Warehouse, dims: Warehouse, claims: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """Bring the facts up to date with ``claims``; returns what changed by month of service.

    Rejects that were recorded before are not recorded again, so a second refresh changes nothing.
    The figures are published with the facts: asking again for the same ``load_ts`` reads them back.
    """
    load_id = f"refresh {load_ts:%Y-%m-%dT%H%M%S}"
    if not wh.step_commits(load_id, "fact_claim"):
        before = wh.table("fact_claim")
        rejected = wh.table("dlq_claim_load").select("claim_id", F.lit(True).alias("rejected")).distinct()
        old = before.select("claim_id", "claim_key", "etl_loaded_at", *[F.col(c).alias(f"old_{c}") for c in TAKEN])
        now = _staged(dims, claims).join(old, "claim_id", "left").join(rejected, "claim_id", "left").checkpoint(eager=True)
        changed = F.lit(False)
        for c in TAKEN:
            changed = changed | differs(c, f"old_{c}")
        known = now.where("claim_key IS NOT NULL AND error_type IS NULL").withColumn("changed", changed)
        fresh = now.where("claim_key IS NULL AND (error_type IS NULL OR rejected IS NULL)").select(*HEADER_STAGE_COLUMNS)
        added = _split(wh, dims, fresh, load_ts)
        columns = before.columns
        replaced = known.where("changed").withColumn("etl_loaded_at", F.lit(load_ts).cast("timestamp_ntz")).select(*columns)
        kept = before.join(replaced.select("claim_id"), "claim_id", "left_anti").select(*columns)

        def counted(facts: DataFrame, kind: str | None) -> DataFrame:
            """Facts before the refresh (kind null) or after it, with what they add to the month's figures."""
            paid = [F.col("total_paid") if (kind is None) == first else F.lit(0) for first in (True, False)]
            return facts.select("service_date", F.lit(kind).cast("string").alias("kind"), paid[0].alias("before"), paid[1].alias("after"))

        parts = ((before, None), (added.facts, "new"), (replaced, "changed"), (kept, "unchanged"))
        moves = reduce(DataFrame.unionByName, (counted(*part) for part in parts))
        months = moves.groupBy(year_month("service_date").alias("service_month")).agg(
            *[F.count_if(F.col("kind") == k).alias(f"{k}_claims") for k in ("new", "changed", "unchanged")],
            F.sum("before").cast(MONEY).alias("paid_before"), F.sum("after").cast(MONEY).alias("paid_after"),
        )
        writes = [
            TableWrite("fact_claim", kept.unionByName(replaced).unionByName(added.facts)),
            TableWrite("dlq_claim_load", added.rejects, "append"),
            TableWrite("claim_changes", months.where("new_claims + changed_claims + unchanged_claims > 0")),
        ]
        wh.publish(load_id, "fact_claim", writes, added.rows_written, added.rows_rejected)
    return wh.table("claim_changes")
