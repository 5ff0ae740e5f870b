"""The monthly claims summary table: the monthly volume trend, stored for fast reads.

A refresh computes the trend, checks that ``year_month`` is unique and publishes
the result as a replacement through the commit log, so a reader sees the old or
the new contents whole, and a failed refresh leaves the old contents readable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimstar.operators.constraints import require_valid
from claimstar.plans.analytics import monthly_volume_trend
from claimstar.sources.store import TableWrite, Warehouse

SUMMARY_TABLE = "mv_monthly_claims_summary"


def _fact_version(wh: Warehouse) -> int:
    """Sequence number of the newest commit that touched the header fact."""
    return max((r["seq"] for r in wh.commits() if r["table_name"] == "fact_claim"), default=0)


def refresh_monthly_summary(wh: Warehouse, as_of: dt.date) -> DataFrame:
    """Recompute and publish the summary unless it is current for ``as_of`` and the facts."""
    load_id = f"summary-{as_of.isoformat()}-facts{_fact_version(wh)}"
    if not wh.step_commits(load_id, SUMMARY_TABLE):
        trend = monthly_volume_trend(wh, as_of).checkpoint(eager=True)
        require_valid(SUMMARY_TABLE, trend, not_null=["year_month", "claim_count"], unique=[["year_month"]])
        wh.publish(load_id, SUMMARY_TABLE, [TableWrite(SUMMARY_TABLE, trend)], rows_written=trend.count())
    return read_monthly_summary(wh)


def read_monthly_summary(wh: Warehouse) -> DataFrame:
    return wh.table(SUMMARY_TABLE).orderBy(F.col("year_month"))
