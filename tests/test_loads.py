"""Warehouse loads on small hand-built extracts: versions across loads, watermarks,
rejects, constraint aborts and resuming an interrupted load."""

from __future__ import annotations

import datetime as dt
import decimal
import json

import pytest
from pyspark.sql import functions as F

from claimstar.operators.constraints import ConstraintViolation
from claimstar.plans import warehouse as loads
from claimstar.sources.source import SourceTables
from claimstar.sources.store import Warehouse

from extracts import d, write_source

D = decimal.Decimal
TS = dt.datetime(2024, 1, 1, 9, 30)


def plan(pid, ptype="PPO"):
    return (pid, f"Plan {pid}", ptype, D("1000.00"), None, TS)


def member(mid, enrolled, state="CA", zip_code="90001"):
    return (mid, "Ann", "Lee", d("1980-01-01"), "F", state, zip_code, d(enrolled), TS)


def provider(pid, specialty="Cardiology"):
    return (pid, f"Dr {pid}", "Individual", specialty, "CA", "90001", TS)


def claim(cid, mid, pid, service, processed, status="Paid", paid="100.00"):
    return (cid, mid, pid, d(service), d(processed), "Professional", status, None,
            D("200.00"), D("150.00"), D(paid), D("10.00"), 1, TS)


def line(lid, cid, n, service, proc="99213", diag="A01.1", units=D("1.00"), member_amount=D("0.00")):
    return (lid, cid, n, d(service), proc, diag, "11", units, D("200.00"), D("150.00"), D("100.00"), member_amount)


BASE = {
    "plan_types": [plan("PA"), plan("PB", "HMO")],
    "diagnosis_codes": [("A01.1", "Typhoid", "Chapter 1"), ("B02.2", "Zoster", None)],
    "procedure_codes": [("99213", "Office visit", "E&M")],
    "members": [member("M1", "2024-01-01"), member("M2", "2024-01-01")],
    "member_plan_history": [(1, "M1", "PA", d("2025-01-01"), None, TS), (2, "M2", "PA", d("2024-01-01"), None, TS)],
    "providers": [provider("P1"), provider("P2")],
    "provider_network_history": [
        (10, "P1", "In-Network", d("2020-01-01"), None, TS),
        (11, "P1", "Out-of-Network", d("2020-01-01"), None, TS),
    ],
    "claims": [
        claim("C1", "M1", "P1", "2024-12-31", "2025-03-01"),
        claim("C2", "M1", "P1", "2025-06-30", "2025-03-01"),
        claim("C3", "M1", "P2", "2025-02-15", "2025-03-01"),
        claim("C4", "M9", "P9", "2025-02-01", "2025-03-01"),
        claim("C5", "M2", "P1", "2025-02-01", "2025-03-02"),
    ],
    "claim_lines": [
        line(1, "C2", 1, "2025-06-30"),
        line(2, "C2", 2, "2025-06-30", proc=None, diag="zz9"),
        line(3, "C1", 1, "2024-12-31"),
        line(4, "C5", 1, "2025-02-01", proc="99213 "),
    ],
}


def build(spark, scratch, tables):
    src_dir = write_source(spark, f"{scratch}/src", tables)
    return SourceTables.read(spark, src_dir), Warehouse(spark, f"{scratch}/wh")


def audit(df):
    return {r.step: (r.rows_written, r.rows_rejected) for r in df.collect()}


def test_first_load_routes_rejects_and_links_lines(spark, scratch):
    src, wh = build(spark, scratch, BASE)
    got = audit(loads.load_warehouse(spark, src, wh, d("2025-03-31")))
    assert got["dim_date"] == (4018, 0)
    assert got["dim_member"] == (2, 0) and got["dim_provider"] == (2, 0)
    # C1 predates M1's only version; C3's provider P2 has no history, so its version starts at as_of.
    assert got["fact_claim"] == (2, 3)
    assert got["fact_claim_line"] == (3, 1)
    dlq = {r.claim_id: r for r in wh.table("dlq_claim_load").collect()}
    assert dlq["C4"].error_type == "MISSING_MEMBER"
    assert dlq["C3"].error_type == "MISSING_PROVIDER"
    assert dlq["C1"].error_type in ("MISSING_MEMBER", "MISSING_CLAIM")
    payload = json.loads([r for r in wh.table("dlq_claim_load").collect() if r.claim_id == "C4"][0].source_payload)
    assert payload["member_key"] is None and payload["provider_key"] is None and payload["error_type"] == "MISSING_MEMBER"
    # The tie on P1's network date goes to the higher id.
    p1 = [r for r in wh.table("dim_provider").collect() if r.provider_id == "P1"][0]
    assert p1.network_status == "Out-of-Network"
    lines = {(r.claim_id, r.claim_line_number): r for r in wh.table("fact_claim_line").collect()}
    assert lines[("C2", 2)].procedure_key == -1 and lines[("C2", 2)].diagnosis_key == -1
    assert lines[("C5", 1)].procedure_key == -1
    keys = [r.claim_key for r in wh.table("fact_claim").collect()]
    assert all(k > 0 for k in keys) and len(set(keys)) == len(keys)


def test_rerun_with_same_parameters_adds_nothing(spark, scratch):
    src, wh = build(spark, scratch, BASE)
    first = audit(loads.load_warehouse(spark, src, wh, d("2025-03-31")))
    counts = {t: wh.table(t).count() for t in ("fact_claim", "fact_claim_line", "dlq_claim_load", "dim_member")}
    second = audit(loads.load_warehouse(spark, src, Warehouse(spark, wh.root), d("2025-03-31")))
    assert first == second
    assert counts == {t: wh.table(t).count() for t in counts}


def test_interrupted_load_resumes_to_the_same_tables(spark, scratch, monkeypatch):
    src, wh = build(spark, scratch, BASE)
    original = loads._run_step

    def failing(wh_, src_, step, *args):
        if step == "fact_claim_line":
            raise RuntimeError("executor lost")
        return original(wh_, src_, step, *args)

    monkeypatch.setattr(loads, "_run_step", failing)
    with pytest.raises(RuntimeError):
        loads.load_warehouse(spark, src, wh, d("2025-03-31"))
    assert wh.table("fact_claim_line").count() == 0
    assert wh.table("fact_claim").count() == 2
    monkeypatch.setattr(loads, "_run_step", original)
    resumed = audit(loads.load_warehouse(spark, src, Warehouse(spark, wh.root), d("2025-03-31")))
    clean_src, clean = build(spark, f"{scratch}/clean", BASE)
    straight = audit(loads.load_warehouse(spark, clean_src, clean, d("2025-03-31")))
    assert resumed == straight
    for t in ("fact_claim", "fact_claim_line", "dlq_claim_load"):
        cols = [c for c in wh.table(t).columns if c not in ("dlq_id",)]
        assert sorted(map(tuple, wh.table(t).select(cols).collect())) == sorted(map(tuple, clean.table(t).select(cols).collect()))


def test_second_load_versions_members_and_honours_watermark(spark, scratch):
    tables = dict(BASE)
    src, wh = build(spark, scratch, tables)
    loads.load_warehouse(spark, src.as_seen_at(d("2025-03-01")), wh, d("2025-03-01"))
    assert [r.claim_id for r in wh.table("fact_claim").collect()] == ["C2"]
    changed = dict(BASE)
    changed["member_plan_history"] = BASE["member_plan_history"] + [(3, "M1", "PB", d("2025-07-01"), None, TS)]
    changed["claims"] = BASE["claims"] + [
        claim("C6", "M1", "P1", "2025-07-01", "2025-08-01"),
        claim("C7", "M1", "P1", "2025-07-02", "2025-03-01"),
    ]
    src2, _ = build(spark, f"{scratch}/v2", changed)
    wh2 = Warehouse(spark, wh.root)
    loads.load_warehouse(spark, src2.as_seen_at(d("2025-08-31")), wh2, d("2025-08-31"))
    versions = sorted(
        (r.plan_id, r.effective_start, r.effective_end, r.is_current)
        for r in wh2.table("dim_member").collect()
        if r.member_id == "M1"
    )
    assert versions == [("PA", d("2025-01-01"), d("2025-06-30"), False), ("PB", d("2025-07-01"), d("9999-12-31"), True)]
    loaded = {r.claim_id for r in wh2.table("fact_claim").collect()}
    # C7 was processed on the first load's watermark day, so it is never picked up.
    assert "C6" in loaded and "C7" not in loaded
    # The second line load started from the first load's day.
    assert loads.line_watermark(wh2) == "2025-03-01"


def test_reloaded_claim_aborts_and_publishes_nothing(spark, scratch):
    src, wh = build(spark, scratch, BASE)
    loads.load_warehouse(spark, src, wh, d("2025-03-31"))
    again = dict(BASE)
    again["claims"] = [claim("C5", "M2", "P1", "2025-02-01", "2025-05-01")]
    src2, _ = build(spark, f"{scratch}/v2", again)
    before = wh.table("fact_claim").count()
    with pytest.raises(ConstraintViolation):
        loads.load_warehouse(spark, src2, Warehouse(spark, wh.root), d("2025-05-31"))
    assert Warehouse(spark, wh.root).table("fact_claim").count() == before


def test_date_outside_calendar_aborts(spark, scratch):
    tables = dict(BASE)
    tables["claims"] = [claim("C9", "M2", "P1", "2031-01-01", "2025-03-02")]
    src, wh = build(spark, scratch, tables)
    with pytest.raises(ConstraintViolation):
        loads.load_warehouse(spark, src, wh, d("2025-03-31"))
    assert wh.table("fact_claim").count() == 0


def test_null_units_fail_the_line_load(spark, scratch):
    tables = dict(BASE)
    tables["claim_lines"] = [line(9, "C5", 1, "2025-02-01", units=None)]
    src, wh = build(spark, scratch, tables)
    with pytest.raises(ConstraintViolation):
        loads.load_warehouse(spark, src, wh, d("2025-03-31"))


def test_provider_without_history_changing_specialty_fails(spark, scratch):
    src, wh = build(spark, scratch, BASE)
    loads.load_warehouse(spark, src, wh, d("2025-03-31"))
    p2 = [r for r in wh.table("dim_provider").collect() if r.provider_id == "P2"][0]
    assert (p2.network_status, p2.effective_start) == ("Out-of-Network", d("2025-03-31"))
    changed = dict(BASE)
    changed["providers"] = [provider("P1"), provider("P2", "Oncology")]
    src2, _ = build(spark, f"{scratch}/v2", changed)
    with pytest.raises(ConstraintViolation):
        loads.load_warehouse(spark, src2, Warehouse(spark, wh.root), d("2025-04-30"))


def test_replay_keeps_versions_and_reports_each_load(spark, scratch):
    src, wh = build(spark, scratch, BASE)
    out = loads.replay_warehouse_loads(spark, src, wh, [d("2025-02-28"), d("2025-03-31")])
    rows = {(r.load_date, r.step): (r.rows_written, r.rows_rejected) for r in out.collect()}
    assert rows[(d("2025-02-28"), "dim_date")] == (4018, 0)
    assert rows[(d("2025-03-31"), "dim_date")] == (0, 0)
    assert rows[(d("2025-02-28"), "fact_claim")] == (0, 0)
    assert wh.table("dim_member").where(F.col("is_current")).count() == 2


def test_replayed_loads_get_the_lines_without_a_join(spark, scratch):
    src, _ = build(spark, scratch, BASE)
    seen = loads.extract_for_load(src, d("2025-02-28"))
    assert "Join" not in seen.claim_lines._jdf.queryExecution().analyzed().toString()
    assert seen.claims.count() < src.claims.count()


def test_reset_empties_the_warehouse_without_deleting_files(spark, scratch):
    src, wh = build(spark, scratch, BASE)
    loads.load_warehouse(spark, src, wh, d("2025-03-31"))
    batches_before = len(wh.visible_batches("fact_claim"))
    loads.init_warehouse(spark, wh, reset=True)
    assert wh.table("fact_claim").count() == 0 and wh.table("dim_member").count() == 1
    assert batches_before >= 1
    fresh = Warehouse(spark, wh.root)
    again = audit(loads.load_warehouse(spark, src, fresh, d("2025-03-31")))
    # Commits from before the reset do not count, so the same load runs again in full.
    assert again["fact_claim"] == (2, 3) and fresh.table("fact_claim").count() == 2


def test_crash_between_writing_files_and_committing_leaves_nothing_visible(spark, scratch, monkeypatch):
    src, wh = build(spark, scratch, BASE)
    real_publish = Warehouse.publish

    def write_then_crash(self, load_id, step, writes, *args, **kwargs):
        if step == "fact_claim":
            for w in writes:
                self._write_batch(w, f"{load_id}.{step}")
            raise RuntimeError("driver lost before the commit")
        return real_publish(self, load_id, step, writes, *args, **kwargs)

    monkeypatch.setattr(Warehouse, "publish", write_then_crash)
    with pytest.raises(RuntimeError):
        loads.load_warehouse(spark, src, wh, d("2025-03-31"))
    monkeypatch.setattr(Warehouse, "publish", real_publish)
    after_crash = Warehouse(spark, wh.root)
    assert after_crash.table("fact_claim").count() == 0 and after_crash.table("dlq_claim_load").count() == 0
    resumed = audit(loads.load_warehouse(spark, src, after_crash, d("2025-03-31")))
    assert resumed["fact_claim"] == (2, 3) and resumed["fact_claim_line"] == (3, 1)
    ids = [r.claim_id for r in after_crash.table("fact_claim").collect()]
    assert sorted(ids) == ["C2", "C5"]


def test_stored_tables_are_packed_with_zstd(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    loads.init_warehouse(spark, wh)
    files = wh.table("dim_plan").inputFiles()
    assert files and all(f.endswith(".zstd.parquet") for f in files)
