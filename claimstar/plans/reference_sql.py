"""DuckDB reference SQL for the queries whose result the source tables fully determine.

Each ``sql/<query>.sql`` states what the query returns, written independently
of the Spark plan, over views named after the source tables. Queries on the
warehouse continue ``sql/warehouse_single_load.sql``, which expresses one load
at 2026-07-03 on a fresh warehouse as common table expressions. The tests run
both engines on the same tables and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"
WAREHOUSE_PREFIX = "warehouse_single_load"

# Queries written over the warehouse common table expressions.
WAREHOUSE_QUERIES = {
    "top_providers_yoy",
    "diagnosis_category_spend",
    "member_utilization_by_plan",
    "denial_rate_by_specialty",
    "network_cost_comparison",
    "monthly_volume_trend",
    "cohort_first_year",
    "provider_ytd_cumulative",
    "refresh_monthly_summary",
    "stream_monthly_summary",
    "fact_claim_fk_valid",
    "fact_claim_paid_vs_allowed",
    "dim_member_scd2_integrity",
    "dim_provider_scd2_integrity",
    "fact_line_claim_fk",
    "orphan_procedure_codes",
    "provider_anachronistic_claims",
    "quality_report",
    "dlq_summary",
    "load_warehouse",
    "claim_member_version_lookup",
}


def reference_sql(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    if name in WAREHOUSE_QUERIES:
        text = (SQL_DIR / f"{WAREHOUSE_PREFIX}.sql").read_text() + text
    return text


def reference_queries() -> dict[str, str]:
    names = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != WAREHOUSE_PREFIX)
    return {name: reference_sql(name) for name in names}
