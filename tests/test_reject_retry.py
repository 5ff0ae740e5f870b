"""Rejected claims are loaded exactly once when their versions appear, also after a restart; the others stay."""

from __future__ import annotations

from claimstar.plans import backfill
from claimstar.plans.warehouse import load_warehouse, midnight
from claimstar.sources.source import SourceTables
from claimstar.sources.store import Warehouse
from claimstar.streaming.reject_retry import RejectRetry, stream_rejects
from extracts import d, write_source
from test_loads import TS, claim, member, plan, provider


def extract(spark, folder, history):
    return SourceTables.read(spark, write_source(spark, folder, {
        "plan_types": [plan("P1")],
        "members": [member("M1", "2025-01-01"), member("M2", "2025-01-01")],
        "member_plan_history": history,
        "providers": [provider("V1")],
        "provider_network_history": [(1, "V1", "In-Network", d("2020-01-01"), None, TS)],
        "claims": [claim(f"C{i}", m, "V1", day, "2025-03-01") for i, (m, day) in enumerate([("M1", "2025-02-01"), ("M2", "2025-02-01"), ("M1", "2024-02-01"), ("M2", "2024-02-01")])],
    }))


def test_restarts_lose_and_repeat_nothing(spark, scratch):
    src = extract(spark, f"{scratch}/a", [])
    wh, as_of = Warehouse(spark, f"{scratch}/wh"), d("2025-03-31")
    backfill.backfill_claim_history(src, wh, as_of)
    assert wh.table("dlq_claim_load").count() == 2

    later = extract(spark, f"{scratch}/b", [(1, "M1", "P1", d("2024-01-01"), None, TS)])
    backfill.publish_dimension(wh, "dim_member", backfill.member_dimension(later), "later")

    class Stopped(RejectRetry):
        def __call__(self, batch, batch_id):
            super().__call__(batch, batch_id)
            raise RuntimeError("stopped after publishing")  # before the stream records its progress

    try:
        stream_rejects(wh, Stopped(wh, later.claims, midnight(as_of)))
    except Exception as error:
        assert "stopped after publishing" in str(error)
    retry = RejectRetry(wh, later.claims, midnight(as_of))
    for _ in range(2):
        stream_rejects(wh, retry)
    key = lambda i: {r.member_id: r.member_key for r in wh.table("dim_member").collect()}[i]
    assert [(r.claim_id, r.retry_error, r.member_key) for r in wh.table("recovered_claims").collect()] == [("C2", None, key("M1"))]
    assert [(r.claim_id, r.first_error, r.retry_error) for r in wh.table("waiting_claims").collect()] == [("C3", "MISSING_MEMBER", "MISSING_MEMBER")]
    assert sorted(r.claim_id for r in wh.table("fact_claim").collect()) == ["C0", "C1", "C2"]

    last = extract(spark, f"{scratch}/c", [(i, f"M{i}", "P1", d("2024-01-01"), None, TS) for i in (1, 2)])
    backfill.publish_dimension(wh, "dim_member", backfill.member_dimension(last), "last")
    retry.again("last")
    assert sorted(r.claim_id for r in wh.table("fact_claim").collect()) == ["C0", "C1", "C2", "C3"]
    assert wh.table("waiting_claims").isEmpty()
