"""Jobs run only the load steps they read, and never answer from an outdated warehouse."""

from __future__ import annotations

import pytest

from claimstar import jobs
from claimstar.operators.constraints import ConstraintViolation
from claimstar.operators.scd import scd1_upsert
from claimstar.plans import warehouse as loads
from claimstar.sources.source import SourceTables
from pyspark.sql import functions as F
from test_loads import TS, claim, d, line, member, plan, provider, write_source


def tables(**changes):
    base = {
        "plan_types": [plan("P1")],
        "diagnosis_codes": [],
        "members": [member("M1", "2024-01-01")],
        "member_plan_history": [(1, "M1", "P1", d("2024-01-01"), None, TS)],
        "providers": [provider("V1")],
        "provider_network_history": [(1, "V1", "In-Network", d("2020-01-01"), None, TS)],
        "claims": [claim("C1", "M1", "V1", "2025-02-01", "2025-02-10")],
        # A line without units cannot be loaded.
        "claim_lines": [line(1, "C1", 1, "2025-02-01", units=None)],
    }
    return base | changes


@pytest.fixture(scope="module")
def bad_line_source(spark, tmp_path_factory):
    return write_source(spark, str(tmp_path_factory.mktemp("source")), tables())


@pytest.mark.parametrize(
    "job",
    [
        "load_dim_plan", "load_dim_diagnosis", "load_dim_procedure", "load_dim_member", "load_dim_provider",
        "load_fact_claim", "claim_load_rejects", "claim_member_version_lookup", "line_code_keys",
        "dim_member_scd2_integrity", "dim_provider_scd2_integrity", "stream_fact_claim", "stream_monthly_summary",
    ],
)
def test_jobs_without_line_facts_survive_a_line_that_cannot_load(spark, bad_line_source, job):
    getattr(jobs, job)(spark, bad_line_source).collect()


def test_the_line_load_fails_on_a_line_without_units(spark, bad_line_source):
    with pytest.raises(ConstraintViolation):
        jobs.load_fact_claim_line(spark, bad_line_source)


def test_a_plan_job_loads_no_facts(spark, scratch):
    source = write_source(spark, scratch, tables())
    jobs.load_dim_plan(spark, source).collect()
    steps = {c["step"] for c in jobs.warehouse_for(spark, source, steps=["dim_plan"]).commits()}
    assert "dim_plan" in steps and not steps & {"fact_claim", "fact_claim_line", "dim_member"}


def test_a_changed_extract_is_loaded_again_under_a_uri(spark, scratch):
    write_source(spark, scratch, tables())
    uri = f"file://{scratch}"
    assert {r.plan_id for r in jobs.load_dim_plan(spark, uri).collect()} >= {"P1"}
    write_source(spark, scratch, tables(plan_types=[plan("P2"), plan("P3")]))
    found = {r.plan_id for r in jobs.load_dim_plan(spark, uri).collect()}
    assert {"P2", "P3"} <= found and "P1" not in found


def test_repeated_line_streams_publish_nothing_more(spark, scratch):
    source = write_source(spark, scratch, tables(claim_lines=[line(1, "C1", 1, "2025-02-01")]))
    assert jobs.stream_fact_claim_line(spark, source).count() <= 1
    target = jobs.stream_sink(spark, source, steps=loads.STEPS[:6]).target
    commits = len(target.commits())
    for _ in range(3):
        jobs.stream_fact_claim_line(spark, source)
    assert len(jobs.stream_sink(spark, source, steps=loads.STEPS[:6]).target.commits()) == commits


@pytest.mark.parametrize(
    "table, rows",
    [
        ("dim_member", {"members": [member("M1", "2024-01-01"), member("M1", "2024-01-01", "TX")]}),
        ("dim_provider", {"providers": [provider("V1"), provider("V1")]}),
    ],
)
def test_a_replay_with_a_repeated_current_row_raises(spark, scratch, table, rows):
    source = write_source(spark, scratch, tables(**rows))
    with pytest.raises(ConstraintViolation):
        loads.replay_dimension(spark, SourceTables.read(spark, source), table, [d("2025-12-31")])


def test_type_1_upsert_overwrites_keeps_and_numbers(spark):
    dim = spark.createDataFrame([(1, "a", "old"), (2, "b", "kept"), (3, "c", "text")], "k long, code string, label string")
    src = spark.createDataFrame([("a", "new"), ("c", None), ("d", "first")], "code string, label string")
    out = scd1_upsert(dim, src, natural_key="code", surrogate_key="k", update_cols=["label"], insert_defaults={})
    rows = {r.code: (r.k, r.label) for r in out.withColumn("k", F.col("k").cast("long")).collect()}
    assert rows == {"a": (1, "new"), "b": (2, "kept"), "c": (3, None), "d": (4, "first")}
