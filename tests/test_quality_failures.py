"""Quality checks on made-up tables that break the rule each of them tests."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimstar.plans import quality
from claimstar.plans.facts import HEADER_ERROR_DETAIL, LINE_ERROR_DETAIL, loadable_rejects


class Tables:
    """Stands in for a warehouse whose tables could never be published."""

    def __init__(self, **tables):
        self.tables = tables

    def table(self, name):
        return self.tables[name]

    def dimension(self, name, *columns):
        return self.tables[name].select(*columns)


def result(df):
    row = df.first()
    return row.total_rows, row.passed, row.failed


def test_a_header_with_any_unresolved_key_fails(spark):
    facts = spark.createDataFrame([(1, 1, 1), (0, 1, 1), (1, -1, 1), (1, 1, -1)], "date_key int, member_key long, provider_key long")
    assert result(quality.fact_claim_fk_valid(Tables(fact_claim=facts))) == (4, 1, 3)


@pytest.mark.parametrize("kind", ["member", "provider"])
def test_two_current_versions_fail(spark, kind):
    rows = [("a", True), ("a", False), ("b", True), ("b", True), ("c", False)]
    dim = spark.createDataFrame(rows, f"{kind}_id string, is_current boolean")
    check = getattr(quality, f"dim_{kind}_scd2_integrity")
    assert result(check(Tables(**{f"dim_{kind}": dim}))) == (2, 1, 1)


def test_lines_without_a_header_fail_and_repeated_headers_count_lines_once(spark):
    lines = spark.createDataFrame([(1,), (1,), (2,)], "claim_key long")
    headers = spark.createDataFrame([(1,), (1,)], "claim_key long")
    assert result(quality.fact_line_claim_fk(Tables(fact_claim_line=lines, fact_claim=headers))) == (3, 2, 1)


def test_the_report_agrees_with_each_check_on_repeated_keys(spark):
    headers = [(1, 20240101, 1, 7, "2024-01-01", "Paid", 100, 100), (1, 20240101, 1, 7, "2024-01-01", "Paid", 200, 100), (2, 0, 1, 8, "2023-01-01", "Denied", 0, 0)]
    columns = "claim_key long, date_key int, member_key long, provider_key long, day string, claim_status string, total_paid decimal(12,2), total_allowed decimal(12,2)"
    rows = [(*h[:6], *map(Decimal, h[6:])) for h in headers]
    tables = Tables(
        fact_claim=spark.createDataFrame(rows, columns).withColumn("service_date", F.to_date("day")),
        fact_claim_line=spark.createDataFrame([(1, 5), (1, 5), (3, -1), (3, 99)], "claim_key long, procedure_key int"),
        dim_procedure=spark.createDataFrame([(-1,), (5,)], "procedure_key int"),
        dim_member=spark.createDataFrame([("a", True), ("a", True)], "member_id string, is_current boolean"),
        dim_provider=spark.createDataFrame(
            [(7, "p", True, date(2024, 1, 1)), (8, "q", True, date(2024, 1, 1))],
            "provider_key long, provider_id string, is_current boolean, effective_start date",
        ),
    )
    report = {r.check_name: (r.total_rows_evaluated, r.passed, r.failed) for r in quality.quality_report(tables).collect()}
    assert report == {name: result(check(tables)) for name, check in quality.CHECKS.items()} == {
        "fact_claim_fk_valid": (3, 2, 1),
        "fact_claim_paid_vs_allowed": (2, 1, 1),
        "dim_member_scd2_integrity": (1, 0, 1),
        "dim_provider_scd2_integrity": (2, 2, 0),
        "fact_line_claim_fk": (4, 2, 2),
        "orphan_procedure_codes": (3, 2, 1),
        "provider_anachronistic_claims": (3, 2, 1),
    }


def test_only_rejected_claims_that_now_resolve_are_loadable(spark):
    day = date(2024, 5, 1)
    claims = spark.createDataFrame(
        [("late", "m", "p", day), ("still", "gone", "p", day), ("loaded", "m", "p", day), ("never rejected", "m", "p", day)],
        "claim_id string, member_id string, provider_id string, service_date date",
    )
    rejected = [("late", HEADER_ERROR_DETAIL), ("late", HEADER_ERROR_DETAIL), ("still", HEADER_ERROR_DETAIL), ("loaded", HEADER_ERROR_DETAIL), ("never rejected", LINE_ERROR_DETAIL)]
    dlq = spark.createDataFrame(rejected, "claim_id string, error_detail string")
    version = lambda kind, key: spark.createDataFrame(
        [(key, kind[0], date(2024, 1, 1), date(9999, 12, 31))], f"{kind}_key long, {kind}_id string, effective_start date, effective_end date"
    )
    found = loadable_rejects(dlq, claims.where("claim_id = 'loaded'"), claims, version("member", 3), version("provider", 4))
    assert [tuple(r) for r in found.collect()] == [("late", 20240501, 3, 4)]
    # The lookups may read the waiting claims several times, so they come from a stored copy, not from joins.
    plan = found._jdf.queryExecution().analyzed().toString()
    assert "LeftSemi" not in plan and "LeftAnti" not in plan
