"""Analytics and quality checks on small hand-built warehouse tables: boundary cases."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from claimstar.plans import analytics, quality
from claimstar.plans.dimensions import unknown_only
from claimstar.sources.schemas import WAREHOUSE_SCHEMAS
from claimstar.sources.store import TableWrite, Warehouse

from extracts import d

D = decimal.Decimal
LOADED = dt.datetime(2026, 7, 3)
OPEN = d("9999-12-31")


def fact(key, member_key, provider_key, service, status="Paid", paid="100.00", allowed="100.00", billed="100.00", ctype="Professional"):
    day = d(service)
    return (key, f"C{key}", day.year * 10000 + day.month * 100 + day.day, member_key, provider_key, day, day,
            ctype, status, None, D(billed), D(allowed), D(paid), D("0.00"), 1, LOADED)


def member(key, member_id, enrolled, start, plan_type="HMO", current=True, end=OPEN):
    return (key, member_id, None, None, None, None, None, None, "PA", "Plan A", plan_type, d(enrolled),
            d(start), end, current, None)


def provider(key, provider_id, name, specialty, start="2020-01-01", status="In-Network"):
    return (key, provider_id, name, "Individual", specialty, status, None, None, d(start), OPEN, True, None)


def warehouse(spark, scratch, facts=(), members=(), providers=(), lines=()):
    wh = Warehouse(spark, f"{scratch}/wh")
    tables = {
        "fact_claim": spark.createDataFrame(list(facts), WAREHOUSE_SCHEMAS["fact_claim"]),
        "dim_member": spark.createDataFrame(list(members), WAREHOUSE_SCHEMAS["dim_member"]),
        "dim_provider": spark.createDataFrame(list(providers), WAREHOUSE_SCHEMAS["dim_provider"]),
        "fact_claim_line": spark.createDataFrame(list(lines), WAREHOUSE_SCHEMAS["fact_claim_line"]),
        "dim_procedure": unknown_only(spark, "dim_procedure"),
        "dlq_claim_load": spark.createDataFrame([], WAREHOUSE_SCHEMAS["dlq_claim_load"]),
    }
    wh.publish("case", "seed", [TableWrite(name, df) for name, df in tables.items()])
    return wh


def test_rolling_frame_counts_rows_not_calendar_months(spark, scratch):
    facts = [fact(1, 1, 1, "2026-01-10")]
    facts += [fact(k, 1, 1, "2026-02-10") for k in (2, 3)]
    facts += [fact(k, 1, 1, "2026-04-10") for k in range(4, 10)]
    wh = warehouse(spark, scratch, facts, providers=[provider(1, "P1", "Dr A", "X")])
    rows = analytics.monthly_volume_trend(wh, d("2026-07-03")).collect()
    assert [(r.year_month, r.claim_count, r.rolling_3mo_claims) for r in rows] == [
        ("2026-01", 1, 1), ("2026-02", 2, 2), ("2026-04", 6, 3)
    ]
    assert rows[1].rolling_3mo_paid == D("150.00")


def test_cohort_leaves_out_members_without_claims_and_interpolates_median(spark, scratch):
    counts = {"M0": 0, "M1": 1, "M2": 2, "M3": 3, "M4": 10}
    members = [member(i + 1, mid, "2024-02-29", "2024-02-29") for i, mid in enumerate(counts)]
    facts, key = [], 1
    for i, (mid, n) in enumerate(counts.items()):
        for _ in range(n):
            facts.append(fact(key, i + 1, 1, "2024-03-15"))
            key += 1
    # Outside the window (enrollment + 12 months is 2025-02-28) and on its last day.
    facts.append(fact(key, 2, 1, "2025-03-01"))
    facts.append(fact(key + 1, 1, 1, "2024-02-28"))
    wh = warehouse(spark, scratch, facts, members, [provider(1, "P1", "Dr A", "X")])
    row = analytics.cohort_first_year(wh, 2022).collect()
    assert [(r.cohort_year, r.cohort_size, r.avg_claims_first_year, r.median_claims) for r in row] == [
        (d("2024-01-01"), 4, D("4.00"), 2.5)
    ]
    approx = analytics.cohort_first_year(wh, 2022, approx=True).first()
    assert approx.cohort_size == 4 and approx.median_claims in (2.0, 3.0)


def test_ytd_floor_is_strict_and_alert_is_inclusive(spark, scratch):
    facts = [
        fact(1, 1, 1, "2026-01-01", paid="150000.00", allowed="150000.00"),
        fact(2, 1, 1, "2026-01-02", paid="0.01", allowed="1.00"),
        fact(3, 1, 1, "2026-01-03", paid="849999.99", allowed="900000.00"),
        fact(4, 1, 1, "2026-01-04", status="Denied", paid="5.00"),
    ]
    wh = warehouse(spark, scratch, facts, providers=[provider(1, "P1", "Dr A", "X")])
    rows = analytics.provider_ytd_cumulative(wh, d("2026-07-03")).collect()
    assert [(r.full_date, r.ytd_cumulative_paid, r.threshold_flag) for r in rows] == [
        (d("2026-01-02"), D("150000.01"), None),
        (d("2026-01-03"), D("1000000.00"), "ALERT: >$1M YTD"),
    ]


def test_denial_groups_need_more_than_min_claims(spark, scratch):
    providers = [provider(1, "P1", "Dr A", "Cardiology"), provider(2, "P2", "Dr B", "cardiology")]
    facts = [fact(k, 1, 1, "2026-03-01", status="Denied" if k <= 10 else "Paid") for k in range(1, 101)]
    facts += [fact(k, 1, 2, "2026-03-01", status="DENIED" if k == 101 else "Denied") for k in range(101, 203)]
    wh = warehouse(spark, scratch, facts, providers=providers)
    rows = analytics.denial_rate_by_specialty(wh, d("2026-07-03"), 100).collect()
    assert [(r.specialty, r.total_claims, r.denied_claims, r.denial_rate_pct) for r in rows] == [
        ("cardiology", 102, 101, D("99.02"))
    ]


def test_prior_year_join_on_name_only_duplicates_rows_with_equal_rank(spark, scratch):
    providers = [
        provider(1, "P1", "Dr A", "Cardiology"),
        provider(2, "P2", "Dr A", "Oncology"),
        provider(3, "P3", "Dr B", "Oncology"),
    ]
    facts = [
        fact(1, 1, 1, "2025-05-01", paid="100.00"),
        fact(2, 1, 2, "2025-06-01", paid="0.00"),
        fact(3, 1, 1, "2026-05-01", paid="300.00"),
        fact(4, 1, 3, "2026-05-01", paid="50.00"),
    ]
    wh = warehouse(spark, scratch, facts, providers=providers)
    rows = analytics.top_providers_yoy(wh, d("2026-07-03")).collect()
    got = [(r.provider_name, r.py_paid, r.yoy_diff, r.yoy_pct, r.rank_cy) for r in rows]
    assert got == [
        ("Dr A", D("0.00"), D("300.00"), None, 1),
        ("Dr A", D("100.00"), D("200.00"), D("200.0"), 1),
        ("Dr B", None, D("50.00"), None, 3),
    ]


def test_utilization_is_null_where_no_current_version_starts(spark, scratch):
    members = [member(1, "M1", "2025-01-01", "2026-02-01", "HMO"), member(2, "M2", "2025-01-01", "2026-01-05", None)]
    facts = [fact(1, 1, 1, "2026-01-10"), fact(2, 1, 1, "2026-02-10"), fact(3, 2, 1, "2026-01-11")]
    wh = warehouse(spark, scratch, facts, members, [provider(1, "P1", "Dr A", "X")])
    rows = analytics.member_utilization_by_plan(wh, d("2026-07-03")).collect()
    got = {(r.plan_type, r.year_month): (r.claim_count, r.member_count, r.claims_per_1000_members) for r in rows}
    assert got == {
        ("HMO", "2026-01"): (1, None, None),
        ("HMO", "2026-02"): (1, 1, D("1000.0")),
        (None, "2026-01"): (1, None, None),
    }


def test_paid_vs_allowed_tolerance_is_inclusive(spark, scratch):
    facts = [
        fact(1, 1, 1, "2026-01-01", paid="105.00", allowed="100.00"),
        fact(2, 1, 1, "2026-01-01", paid="105.01", allowed="100.00"),
        fact(3, 1, 1, "2026-01-01", status="Paid ", paid="999.00", allowed="1.00"),
    ]
    wh = warehouse(spark, scratch, facts, providers=[provider(1, "P1", "Dr A", "X")])
    row = quality.fact_claim_paid_vs_allowed(wh).first()
    assert (row.total_rows, row.passed, row.failed) == (2, 1, 1)


def test_checks_over_no_rows(spark, scratch):
    wh = warehouse(spark, scratch)
    report = {r.check_name: r for r in quality.quality_report(wh).collect()}
    fk = report["fact_claim_fk_valid"]
    assert (fk.total_rows_evaluated, fk.passed, fk.failed, fk.pass_rate_pct, fk.status) == (0, None, None, None, "FAIL")
    scd = report["dim_member_scd2_integrity"]
    assert (scd.total_rows_evaluated, scd.passed, scd.failed) == (0, 0, 0)
    assert list(report) == sorted(report)


@pytest.mark.parametrize("failing,rate,status", [(1001, D("99.00"), "FAIL"), (1000, D("99.00"), "PASS")])
def test_threshold_uses_the_unrounded_rate(spark, scratch, failing, rate, status):
    provider_rows = [provider(1, "P1", "Dr A", "X", start="2026-01-01")]
    base = spark.range(100_000).select(
        F.col("id").alias("claim_key"),
        F.concat(F.lit("C"), F.col("id").cast("string")).alias("claim_id"),
        F.lit(20260601).alias("date_key"),
        F.lit(1).cast("long").alias("member_key"),
        F.lit(1).cast("long").alias("provider_key"),
        F.when(F.col("id") < failing, F.lit(d("2025-06-01"))).otherwise(F.lit(d("2026-06-01"))).alias("service_date"),
    )
    wh = warehouse(spark, scratch, providers=provider_rows)
    facts = base.select(
        *base.columns,
        F.col("service_date").alias("processed_date"),
        F.lit("Professional").alias("claim_type"),
        F.lit("Paid").alias("claim_status"),
        F.lit(None).cast("string").alias("denial_reason"),
        *[F.lit(D("1.00")).cast("decimal(12,2)").alias(c) for c in ("total_billed", "total_allowed", "total_paid", "member_liability")],
        F.lit(1).cast("short").alias("line_count"),
        F.lit(LOADED).alias("etl_loaded_at"),
    )
    wh.publish("case", "facts", [TableWrite("fact_claim", facts)])
    row = [r for r in quality.quality_report(wh).collect() if r.check_name == "provider_anachronistic_claims"][0]
    assert (row.total_rows_evaluated, row.pass_rate_pct, row.status) == (100_000, rate, status)


def test_resubmissions_and_repeated_lines_on_awkward_rows(spark):
    from claimstar.plans.quality import repeated_claim_lines, resubmitted_claims
    from claimstar.sources.schemas import SOURCE_SCHEMAS

    def claim(cid, processed, status="Paid", billed="10.00"):
        return (cid, "M1", "P1", d("2026-01-05"), d(processed), "Professional", status, None,
                D(billed), D("8.00"), D("5.00"), D("1.00"), 1, None)

    claims = spark.createDataFrame(
        [claim("C3", "2026-02-01", "Denied"), claim("C1", "2026-01-10"), claim("C2", "2026-01-10", "Denied"),
         claim("C9", "2026-01-11", billed="10.01")],
        SOURCE_SCHEMAS["claims"],
    )
    (row,) = resubmitted_claims(claims).collect()
    assert (row.claim_count, row.first_claim_id, row.last_processed, row.denied_copies) == (3, "C1", d("2026-02-01"), 2)

    def line(lid, n, proc, units="1.00"):
        return (lid, "C1", n, d("2026-01-05"), proc, None, "11", None if units is None else D(units),
                D("3.00"), D("2.00"), D("1.00"), D("0.00"))

    lines = spark.createDataFrame(
        [line(1, 1, None, None), line(2, 2, None, None), line(3, 3, "99213"), line(4, 5, "99213")],
        SOURCE_SCHEMAS["claim_lines"],
    )
    # Line 2 repeats line 1 (NULL codes and units count as equal); line 5 has no line 4 before it.
    assert [(r.line_number, r.previous_line_id) for r in repeated_claim_lines(lines).collect()] == [(2, 1)]
