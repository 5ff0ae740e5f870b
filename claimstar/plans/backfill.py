"""First load of a warehouse from full histories.

The regular load knows only the newest plan and network status of the extract, so most
older claims find no version on their service date. Here the dimensions are built from all
history rows instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimstar.functions.columns import OPEN_END, later_of
from claimstar.operators.joins import broadcast_if_small
from claimstar.operators.keys import assign_keys
from claimstar.operators.lookup import EPOCH
from claimstar.operators.scd import versions_from_history
from claimstar.plans import dimensions as dims
from claimstar.plans.facts import load_fact_claim
from claimstar.plans.warehouse import load_warehouse, midnight
from claimstar.sources.schemas import DIM_MEMBER, DIM_PROVIDER
from claimstar.sources.source import SourceTables
from claimstar.sources.store import TableWrite, Warehouse

BACKFILL_ID = "backfill"


def _dimension(versions: DataFrame, table: str, natural_key: str) -> DataFrame:
    """A Type 2 dimension of whole histories: keyed versions, only the last of each current, and the unknown row."""
    schema = {"dim_member": DIM_MEMBER, "dim_provider": DIM_PROVIDER}[table]
    rows = versions.withColumns(
        {
            "effective_start": F.col("first_day"),
            "effective_end": F.col("last_day"),
            "is_current": F.col("last_day") == F.lit(OPEN_END),
            "source_updated_at": later_of("updated_at", "first_day"),
        }
    )
    keyed = assign_keys(rows, schema[0].name, [natural_key, "effective_start"])
    keyed = keyed.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return dims.unknown_only(versions.sparkSession, table).unionByName(keyed)


def member_versions(src: SourceTables) -> DataFrame:
    """All plan versions of every member; members without history have one from enrollment on, without a plan."""
    versions = versions_from_history(
        src.member_plan_history, "member_id", "effective_date", "member_plan_id", ["plan_id"], merge_repeats=True
    )
    plans = broadcast_if_small(src.plan_types.groupBy("plan_id").agg(F.max(F.struct("plan_name", "plan_type")).alias("p")))
    rows = src.members.join(versions, "member_id", "left").join(plans, "plan_id", "left").select("*", "p.*")
    return rows.withColumns({"first_day": F.coalesce("first_day", "enrollment_date"), "last_day": F.coalesce("last_day", F.lit(OPEN_END))})


def provider_versions(src: SourceTables, as_of: dt.date) -> DataFrame:
    """All network versions of every provider; those without history are out of network from ``as_of`` on."""
    versions = versions_from_history(
        src.provider_network_history, "provider_id", "effective_date", "provider_network_id", ["network_status"], merge_repeats=True
    )
    default = {"first_day": as_of, "last_day": OPEN_END, "network_status": dims.DEFAULT_NETWORK_STATUS}
    return src.providers.join(versions, "provider_id", "left").withColumns({c: F.coalesce(c, F.lit(v)) for c, v in default.items()})


def member_dimension(src: SourceTables) -> DataFrame:
    return _dimension(member_versions(src), "dim_member", "member_id")


def provider_dimension(src: SourceTables, as_of: dt.date) -> DataFrame:
    return _dimension(provider_versions(src, as_of), "dim_provider", "provider_id")


def load_claims(wh: Warehouse, claims: DataFrame, load_id: str, load_ts: dt.datetime) -> None:
    """Load all ``claims`` against the published dimensions, once per ``load_id``."""
    if wh.step_commits(load_id, "fact_claim"):
        return
    tables = ("dim_member", "dim_provider", "dim_date", "dlq_claim_load")
    result = load_fact_claim(
        wh.table("fact_claim"), claims, *map(wh.table, tables), load_ts,
        hwm=EPOCH, key_after=wh.max_key("fact_claim"), dlq_after=wh.max_key("dlq_claim_load"),
    )
    writes = [TableWrite("fact_claim", result.facts, "append"), TableWrite("dlq_claim_load", result.rejects, "append")]
    wh.publish(load_id, "fact_claim", writes, result.rows_written, result.rows_rejected)


def publish_dimension(wh: Warehouse, table: str, rows: DataFrame, load_id: str) -> None:
    """Check and publish a whole dimension, once per ``load_id``."""
    if not wh.step_commits(load_id, table):
        rows = rows.checkpoint(eager=True)
        dims.check_dimension(rows, table)
        wh.publish(load_id, table, [TableWrite(table, rows)])


def backfill_claim_history(src: SourceTables, wh: Warehouse, as_of: dt.date) -> DataFrame:
    """Fill an empty warehouse from whole histories; returns what became of each claim, as read from the facts and rejects.

    A run that was stopped goes on where it was, like any load.
    """
    load_warehouse(wh.spark, src, wh, as_of, steps=["dim_date"])
    publish_dimension(wh, "dim_member", member_dimension(src), BACKFILL_ID)
    publish_dimension(wh, "dim_provider", provider_dimension(src, as_of), BACKFILL_ID)
    load_claims(wh, src.claims, BACKFILL_ID, midnight(as_of))

    key = lambda name: F.get_json_object("source_payload", f"$.{name}").cast("long").alias(name)
    rejected = wh.table("dlq_claim_load").select("claim_id", "error_type", key("member_key"), key("provider_key"))
    loaded = wh.table("fact_claim").select("claim_id", F.lit(None).cast("string").alias("error_type"), "member_key", "provider_key")
    members = wh.dimension("dim_member", "member_key", "plan_id", F.col("effective_start").alias("member_start"))
    providers = wh.dimension("dim_provider", "provider_key", "network_status", F.col("effective_start").alias("provider_start"))
    found = loaded.unionByName(rejected).join(members, "member_key", "left").join(providers, "provider_key", "left")
    return found.select("claim_id", "error_type", "plan_id", "member_start", "network_status", "provider_start")
