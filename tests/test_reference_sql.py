"""Each query with reference SQL returns the same rows as DuckDB on the same tables."""

from __future__ import annotations

import pytest

from claimstar import jobs
from claimstar.compare import diff
from claimstar.plans.reference_sql import WAREHOUSE_QUERIES, reference_queries

REFERENCE = reference_queries()
# These load a warehouse too, which refuses repeated claims.
LOADING = {"backfill_claim_history", "refresh_changed_claims"}
SOURCE_ONLY = sorted(set(REFERENCE) - WAREHOUSE_QUERIES - LOADING)


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_matches_reference_sf0001(spark, data_dir, name):
    folder = f"{data_dir}/sf0.001"
    assert diff(getattr(jobs, name)(spark, folder), folder, REFERENCE[name]) is None


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_matches_reference_sf001(spark, data_dir, name):
    folder = f"{data_dir}/sf0.01"
    assert diff(getattr(jobs, name)(spark, folder), folder, REFERENCE[name]) is None


@pytest.mark.parametrize("name", SOURCE_ONLY)
def test_source_queries_match_on_odd_tables(spark, data_dir, name):
    """The odd tables repeat rows and keys and carry NULLs; source-level queries still agree."""
    folder = f"{data_dir}/odd"
    assert diff(getattr(jobs, name)(spark, folder), folder, REFERENCE[name]) is None


@pytest.mark.parametrize(
    "table,key", [("fact_claim", "claim_key"), ("fact_claim_line", "claim_line_key"), ("dlq_claim_load", "dlq_id"),
                  ("dim_member", "member_key"), ("dim_provider", "provider_key")]
)
def test_surrogate_keys_are_distinct_and_dense(spark, data_dir, table, key):
    wh = jobs.warehouse_for(spark, f"{data_dir}/sf0.01")
    keys = [r[0] for r in wh.table(table).where(f"{key} > 0").select(key).collect()]
    assert len(keys) == len(set(keys))
    assert sorted(keys) == list(range(1, len(keys) + 1))


APPROXIMATE = {
    "approx_network_cost_comparison": ("network_cost_comparison", ["year_number", "network_status"], "unique_members"),
    "approx_diagnosis_category_spend": ("diagnosis_category_spend", ["diagnosis_category", "icd_chapter"], "claim_count"),
    "approx_member_utilization_by_plan": ("member_utilization_by_plan", ["plan_type", "year_month"], "member_count"),
}


@pytest.mark.parametrize("name", sorted(APPROXIMATE))
def test_approximate_distinct_counts_stay_within_five_percent(spark, data_dir, name):
    exact_name, keys, counted = APPROXIMATE[name]
    folder = f"{data_dir}/sf0.01"
    approx = {tuple(r[k] for k in keys): r for r in getattr(jobs, name)(spark, folder).collect()}
    exact = {tuple(r[k] for k in keys): r for r in getattr(jobs, exact_name)(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for key, row in exact.items():
        want, got = row[counted], approx[key][counted]
        if want is None:
            assert got is None
        else:
            assert abs(got - want) <= 0.05 * want
        for col in row.__fields__:
            if col != counted and not col.startswith(("paid_per", "claims_per")):
                assert approx[key][col] == row[col]


def test_approximate_median_rank_error_is_within_one_percent(spark, data_dir):
    from pyspark.sql import functions as F

    folder = f"{data_dir}/sf0.01"
    approx = {r.cohort_year: r for r in jobs.approx_cohort_median(spark, folder).collect()}
    exact = {r.cohort_year: r for r in jobs.cohort_first_year(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    wh = jobs.warehouse_for(spark, folder)
    members = wh.table("dim_member")
    current = members.where(F.col("is_current") & (F.year("enrollment_date") >= 2022)).select("member_id", "enrollment_date")
    keys = members.select("member_key", "member_id").join(current, "member_id")
    counts = (
        wh.table("fact_claim").join(keys, "member_key")
        .where((F.col("service_date") >= F.col("enrollment_date"))
               & (F.col("service_date") <= F.add_months("enrollment_date", 12)))
        .groupBy("member_id", "enrollment_date").count()
        .select(F.trunc("enrollment_date", "year").alias("cohort"), "count")
        .collect()
    )
    for cohort, row in exact.items():
        values = [r["count"] for r in counts if r["cohort"] == cohort]
        v = approx[cohort].median_claims
        below = sum(1 for x in values if x < v)
        above = sum(1 for x in values if x > v)
        size = row.cohort_size
        assert len(values) == size and approx[cohort].cohort_size == size
        assert below <= 0.51 * size and above <= 0.51 * size


@pytest.mark.parametrize("name,key", [("replay_dim_member_history", "member_id"), ("replay_dim_provider_history", "provider_id")])
def test_replayed_versions_have_one_current_row_and_do_not_overlap(spark, data_dir, name, key):
    from pyspark.sql import functions as F

    dim = getattr(jobs, name)(spark, f"{data_dir}/sf0.001").where(F.col(key) != "N/A")
    per_key = dim.groupBy(key).agg(F.count_if("is_current").alias("current"))
    assert per_key.where(F.col("current") != 1).count() == 0
    # Non-empty versions of one key never share a day; a same-date change leaves an empty interval.
    real = dim.where(F.col("effective_start") <= F.col("effective_end")).select(
        key, "effective_start", "effective_end", F.monotonically_increasing_id().alias("v")
    ).checkpoint(eager=True)
    a, b = real.alias("a"), real.alias("b")
    overlaps = a.join(
        b,
        (F.col(f"a.{key}") == F.col(f"b.{key}"))
        & (F.col("a.v") < F.col("b.v"))
        & (F.col("a.effective_start") <= F.col("b.effective_end"))
        & (F.col("b.effective_start") <= F.col("a.effective_end")),
    )
    assert overlaps.count() == 0


def test_line_code_keys_map_back_to_each_lines_own_code(spark, data_dir):
    from pyspark.sql import functions as F

    folder = f"{data_dir}/sf0.01"
    keys = jobs.line_code_keys(spark, folder)
    lines = spark.read.parquet(f"{folder}/claim_lines.parquet").select("claim_line_id", "procedure_code", "diagnosis_code")
    assert keys.count() == lines.count() == keys.select("claim_line_id").distinct().count()
    wh = jobs.warehouse_for(spark, folder)
    procs = wh.table("dim_procedure").select("procedure_key", F.col("procedure_code").alias("_pc"))
    diags = wh.table("dim_diagnosis").select("diagnosis_key", F.col("diagnosis_code").alias("_dc"))
    known_p = spark.read.parquet(f"{folder}/procedure_codes.parquet").select(F.col("procedure_code").alias("_kp"))
    known_d = spark.read.parquet(f"{folder}/diagnosis_codes.parquet").select(F.col("diagnosis_code").alias("_kd"))
    joined = (
        lines.join(keys, "claim_line_id")
        .join(procs, "procedure_key", "left")
        .join(diags, "diagnosis_key", "left")
        .join(known_p, F.col("procedure_code") == F.col("_kp"), "left")
        .join(known_d, F.col("diagnosis_code") == F.col("_kd"), "left")
    )
    wrong = joined.where(
        ((F.col("procedure_key") == -1) != F.col("_kp").isNull())
        | ((F.col("procedure_key") != -1) & (F.col("_pc") != F.col("procedure_code")))
        | ((F.col("diagnosis_key") == -1) != F.col("_kd").isNull())
        | ((F.col("diagnosis_key") != -1) & (F.col("_dc") != F.col("diagnosis_code")))
    )
    assert wrong.count() == 0


def test_assigned_surrogate_keys_are_distinct_above_the_maximum_and_stable(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    first = {r.member_id: r.member_key for r in jobs.assign_surrogate_keys(spark, folder).collect()}
    second = {r.member_id: r.member_key for r in jobs.assign_surrogate_keys(spark, folder, max_key=1000).collect()}
    members = spark.read.parquet(f"{folder}/members.parquet").count()
    assert len(first) == members and len(set(first.values())) == members
    assert min(first.values()) == 1001 and max(first.values()) == 1000 + members
    assert first == second


def test_header_rejects_partition_the_staged_claims_and_carry_the_staged_row(spark, data_dir):
    import json

    folder = f"{data_dir}/sf0.01"
    rejects = jobs.claim_load_rejects(spark, folder).collect()
    loaded = {r.claim_id for r in jobs.load_fact_claim(spark, folder).select("claim_id").collect()}
    rejected = [r.claim_id for r in rejects]
    staged = spark.read.parquet(f"{folder}/claims.parquet").count()
    assert len(rejected) == len(set(rejected)) and not loaded & set(rejected)
    assert len(loaded) + len(rejected) == staged
    fields = {
        "claim_id", "date_key", "member_key", "provider_key", "service_date", "processed_date", "claim_type",
        "claim_status", "denial_reason", "total_billed", "total_allowed", "total_paid", "member_liability",
        "line_count", "error_type",
    }
    for r in rejects:
        payload = json.loads(r.source_payload)
        assert set(payload) == fields and payload["error_type"] == r.error_type and payload["claim_id"] == r.claim_id
        assert r.error_type in ("MISSING_MEMBER", "MISSING_PROVIDER")
        assert (payload["member_key"] is None) == (r.error_type == "MISSING_MEMBER")


def test_line_rejects_and_line_facts_cover_every_source_line_once(spark, data_dir):
    import json

    folder = f"{data_dir}/sf0.01"
    rejects = jobs.claim_line_load_rejects(spark, folder).collect()
    facts = jobs.load_fact_claim_line(spark, folder).select("claim_id", "claim_line_number").collect()
    loaded = {(r.claim_id, r.claim_line_number) for r in facts}
    rejected = [(json.loads(r.source_payload)["claim_id"], json.loads(r.source_payload)["claim_line_number"]) for r in rejects]
    source = spark.read.parquet(f"{folder}/claim_lines.parquet").count()
    assert len(loaded) == len(facts) and len(rejected) == len(set(rejected)) and not loaded & set(rejected)
    assert len(loaded) + len(rejected) == source
    for r in rejects:
        payload = json.loads(r.source_payload)
        assert r.error_type == "MISSING_CLAIM" and payload["claim_key"] is None and payload["claim_id"] == r.claim_id


def test_sample_exact_draws_unchanged_member_rows_reproducibly(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    members = {tuple(r) for r in spark.read.parquet(f"{folder}/members.parquet").collect()}
    a = [tuple(r) for r in jobs.sample_exact(spark, folder).collect()]
    b = [tuple(r) for r in jobs.sample_exact(spark, folder).collect()]
    c = [tuple(r) for r in jobs.sample_exact(spark, folder, seed=7).collect()]
    assert len(a) == 1000 and len(set(a)) == 1000 and set(a) <= members
    assert sorted(a) == sorted(b) and sorted(a) != sorted(c)


def test_replay_audit_writes_the_calendar_once_and_loads_each_claim_once(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    audit = {(r.load_date, r.step): (r.rows_written, r.rows_rejected) for r in jobs.replay_warehouse_loads(spark, folder).collect()}
    dates = sorted({d for d, _ in audit})
    assert len(audit) == 3 * 8 and len(dates) == 3
    assert audit[(dates[0], "dim_date")] == (4018, 0)
    assert audit[(dates[1], "dim_date")] == audit[(dates[2], "dim_date")] == (0, 0)
    wh = jobs.replay_warehouse(spark, folder)
    facts = [r.claim_id for r in wh.table("fact_claim").collect()]
    assert len(facts) == len(set(facts)) == sum(audit[(d, "fact_claim")][0] for d in dates)
