"""Retries of rejected claims, read as a stream of the dead-letter queue.

The watermark of the regular load never returns to a rejected claim. Here the rejects are
looked up again in the newest dimensions, and those that resolve by now are loaded.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimstar.functions.columns import date_key
from claimstar.operators.lookup import EPOCH, new_rows_only, point_in_time_lookup, route_rejects
from claimstar.plans.backfill import load_claims, publish_dimension
from claimstar.plans.facts import HEADER_ERROR_DETAIL, HEADER_STAGE_COLUMNS, LOOKUP_ERRORS, split_staged_claims, stored_stage
from claimstar.plans.warehouse import load_warehouse
from claimstar.sources.schemas import RETRIED_CLAIMS
from claimstar.sources.source import SourceTables
from claimstar.sources.store import TableWrite, Warehouse
from claimstar.streaming.claims_stream import run_stream

RETRY_ID = "retry"


class RejectRetry:
    """A ``foreachBatch`` handler that looks rejected claims up again and loads those that resolve by now.

    Recovered claims are published to the facts together with their outcome; all others wait
    in ``waiting_claims`` and are tried again with the next rejects, or by :meth:`again`. A batch
    publishes under its number, so one that is replayed after a restart changes nothing.
    """

    def __init__(self, wh: Warehouse, claims: DataFrame, load_ts: dt.datetime):
        self.wh, self.claims, self.load_ts = wh, claims, load_ts

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        dead = batch.where(F.col("error_detail") == HEADER_ERROR_DETAIL)
        self._retry(dead.groupBy("claim_id").agg(F.min_by("error_type", "dlq_id").alias("first_error")), f"retry-{batch_id}")

    def again(self, name: str) -> None:
        """Try the waiting claims again, for example after a load named ``name`` brought new versions."""
        self._retry(self.wh.table("waiting_claims").select("claim_id", "first_error").limit(0), f"again-{name}")

    def _retry(self, dead: DataFrame, step: str) -> None:
        wh = self.wh
        if wh.step_commits(RETRY_ID, step):
            return
        waiting = wh.table("waiting_claims").select("claim_id", "first_error")
        dead = new_rows_only(new_rows_only(dead, waiting, ["claim_id"]), wh.table("recovered_claims"), ["claim_id"]).unionByName(waiting)
        staged = self.claims.join(dead, "claim_id")
        for table, natural, key in (("dim_member", "member_id", "member_key"), ("dim_provider", "provider_id", "provider_key")):
            start = key.replace("key", "start")
            versions = wh.table(table).where(F.col(key) > 0).withColumn(start, F.col("effective_start"))
            staged = point_in_time_lookup(staged, versions, natural_key=natural, on_date="service_date", take=[key, start])
        staged = route_rejects(staged.withColumn("date_key", date_key("service_date")), LOOKUP_ERRORS)
        extra = ["first_error", "member_start", "provider_start"]
        staged = stored_stage(staged.select(*HEADER_STAGE_COLUMNS, *extra), ["claim_id"])
        result = split_staged_claims(
            staged.drop(*extra), wh.table("fact_claim"), wh.table("dim_date"), wh.table("dlq_claim_load"), self.load_ts, EPOCH,
            key_after=wh.max_key("fact_claim"), dlq_after=0,
        )
        outcome = staged.withColumnRenamed("error_type", "retry_error").select(*RETRIED_CLAIMS.fieldNames())
        writes = [
            TableWrite("fact_claim", result.facts, "append"),
            TableWrite("recovered_claims", outcome.where("retry_error IS NULL"), "append"),
            TableWrite("waiting_claims", outcome.where("retry_error IS NOT NULL")),
        ]
        wh.publish(RETRY_ID, step, writes, result.rows_written)


def stream_rejects(wh: Warehouse, retry: RejectRetry, max_files_per_trigger: int | None = None) -> None:
    """Pass all rejects written since the last call to ``retry``; progress is kept beside the warehouse tables."""
    reader = wh.spark.readStream.schema(wh.table("dlq_claim_load").schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    run_stream(reader.parquet(f"{wh.table_dir('dlq_claim_load')}/batch=*"), retry, f"{wh.root}/stream_checkpoints/rejects")


def replay_rejects(
    wh: Warehouse, src: SourceTables, first: Callable[[], dict[str, DataFrame]], last: Callable[[], dict[str, DataFrame]], load_ts: dt.datetime
) -> DataFrame:
    """Load all claims against the ``first`` dimensions, then retry the rejects as a stream against the ``last`` ones.

    Both give whole dimensions by name and are only called if that part isn't done. Returns one row per rejected claim.
    """
    load_warehouse(wh.spark, src, wh, load_ts.date(), load_ts, steps=["dim_date"])
    for load_id, dimensions in (("first", first), ("last", last)):
        if not wh.step_commits(load_id, "dim_provider"):
            for table, rows in dimensions().items():
                publish_dimension(wh, table, rows, load_id)
        if load_id == "first":
            load_claims(wh, src.claims, load_id, load_ts)
    stream_rejects(wh, RejectRetry(wh, src.claims, load_ts))
    return wh.table("recovered_claims").unionByName(wh.table("waiting_claims"))
