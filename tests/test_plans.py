"""Physical plans: no Python on the hot path, no nested-loop joins, pruned fact scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from claimstar.operators.lookup import point_in_time_lookup
from claimstar.plans import analytics, quality
from claimstar.plans.facts import stage_claim_lines
from claimstar.sources.schemas import CLAIM_LINES, nullable

from extracts import d
from test_analytics_cases import fact, member, provider, warehouse

AS_OF = d("2026-07-03")
NO_GO = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


@pytest.fixture(scope="module")
def small_wh(spark, tmp_path_factory):
    scratch = str(tmp_path_factory.mktemp("plans"))
    facts = [fact(1, 1, 1, "2026-03-01"), fact(2, 1, 1, "2025-03-01"), fact(3, 1, 1, "2024-03-01")]
    return warehouse(spark, scratch, facts, [member(1, "M1", "2024-01-01", "2024-01-01")], [provider(1, "P1", "Dr A", "X")])


QUERIES = {
    "top_providers_yoy": lambda wh: analytics.top_providers_yoy(wh, AS_OF),
    "diagnosis_category_spend": lambda wh: analytics.diagnosis_category_spend(wh, AS_OF),
    "member_utilization_by_plan": lambda wh: analytics.member_utilization_by_plan(wh, AS_OF),
    "denial_rate_by_specialty": lambda wh: analytics.denial_rate_by_specialty(wh, AS_OF),
    "network_cost_comparison": lambda wh: analytics.network_cost_comparison(wh, AS_OF),
    "monthly_volume_trend": lambda wh: analytics.monthly_volume_trend(wh, AS_OF),
    "cohort_first_year": lambda wh: analytics.cohort_first_year(wh),
    "provider_ytd_cumulative": lambda wh: analytics.provider_ytd_cumulative(wh, AS_OF),
    "quality_report": lambda wh: quality.quality_report(wh),
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_no_python_or_nested_loop_in_plan(small_wh, name):
    text = plan_text(QUERIES[name](small_wh))
    assert not [op for op in NO_GO if op in text]


@pytest.mark.parametrize("name", ["top_providers_yoy", "denial_rate_by_specialty", "provider_ytd_cumulative"])
def test_year_filters_prune_fact_partitions(small_wh, name):
    formatted = plan_text(QUERIES[name](small_wh))
    assert any(line.startswith("PartitionFilters: [") and "service_year" in line for line in formatted.splitlines())
    fact_scans = [line for line in formatted.splitlines() if line.startswith("ReadSchema") and "claim_status" in line]
    assert fact_scans and all("denial_reason" not in line and "member_liability" not in line for line in fact_scans)


def test_point_in_time_lookup_is_an_equi_join_with_a_range_residual(spark):
    dim = spark.createDataFrame(
        [("M1", d("2025-01-01"), d("9999-12-31"), 1)], "member_id string, effective_start date, effective_end date, member_key long"
    )
    claims = spark.createDataFrame([("C1", "M1", d("2025-02-01"))], "claim_id string, member_id string, service_date date")
    text = plan_text(point_in_time_lookup(claims, dim, natural_key="member_id", on_date="service_date", take=["member_key"]))
    assert "HashJoin" in text or "SortMergeJoin" in text
    assert not [op for op in NO_GO if op in text]


def test_staged_claim_lines_are_shuffled_once(spark):
    row = lambda claim_id, number: (1, claim_id, number, d("2025-02-01"), "99213", None, "11", None, None, None, None, None)
    lines = spark.createDataFrame([row("C1", 1), row("C1", 2), row("C2", 1), row("C3", 1), row(None, 1)], nullable(CLAIM_LINES))
    claims = spark.createDataFrame(
        [("C1", d("2025-03-01")), ("C2", d("2025-03-01")), ("C3", d("2025-01-01"))], "claim_id string, processed_date date"
    )
    staged = lambda: stage_claim_lines(
        lines,
        claims,
        spark.createDataFrame([("C1", 1)], "claim_id string, claim_line_number short"),
        spark.createDataFrame([("C1", 7), ("C3", 8)], "claim_id string, claim_key long"),
        spark.createDataFrame([("99213", 5)], "procedure_code string, procedure_key int"),
        spark.createDataFrame([("A01.1", 6)], "diagnosis_code string, diagnosis_key int"),
        d("2025-02-01"),
    )
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if no table were small
    try:
        text = plan_text(staged(), "simple")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert text.count("Exchange rangepartitioning") == 1 and "hashpartitioning" not in text
    got = {(r.claim_id, r.claim_line_number, r.claim_key, r.procedure_key, r.diagnosis_key, r.error_type) for r in staged().collect()}
    assert got == {("C1", 2, 7, 5, -1, None), ("C2", 1, None, 5, -1, "MISSING_CLAIM")}
