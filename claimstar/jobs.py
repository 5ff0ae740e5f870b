"""Runnable jobs: each takes a Spark session and a source directory.

A source directory holds the nine extract tables as ``<table>.parquet``. Jobs
that query the warehouse first make sure it is built: the warehouse for a
source directory and ``as_of`` lives under the session's shared folder
(``spark.checkpoint.dir``) and is loaded once, then reused by every later job in
any session. Its folder name includes a fingerprint of the source files and of
this library's code, so a changed extract or changed load logic gets a fresh
warehouse instead of a stale one.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstar.operators.keys import assign_keys
from claimstar.operators.lookup import incremental_slice, lookup_or_unknown, new_rows_only, point_in_time_lookup
from claimstar.operators.sampling import sample_exact as sample_rows
from claimstar.plans import analytics, backfill, changes, costs, dimensions, generate, members, networks, quality, summary
from claimstar.plans.facts import HEADER_ERROR_DETAIL, LINE_ERROR_DETAIL, loadable_rejects
from claimstar.plans import warehouse as loads
from claimstar.plans.warehouse import DEFAULT_AS_OF, STEPS, midnight
from claimstar.streaming import claims_stream, reject_retry
from claimstar.sources.source import SOURCE_TABLES, SourceTables, table_path
from claimstar.sources.store import Warehouse, default_warehouse_root, shared_dir, stored_files

REPLAY_DATES = (dt.date(2025, 12, 31), dt.date(2026, 3, 31), dt.date(2026, 7, 3))
WATERMARK_EXAMPLE = dt.date(2026, 6, 1)
LAST_CLOSED_DAY = dt.date(2026, 6, 30)
FORECAST_DAY = dt.date(2025, 7, 1)
FIRST_SEEN_DAY = dt.date(2026, 3, 31)

_PACKAGE = Path(__file__).resolve().parent
# Warehouses by application and folder, with the load steps known to be done.
_READY: dict[tuple[str, str], tuple[Warehouse, set[str]]] = {}
HEADER_STEPS = tuple(step for step in STEPS if step != "fact_claim_line")


def _code_fingerprint() -> str:
    digest = hashlib.sha1()
    for path in sorted(_PACKAGE.rglob("*.py")):
        digest.update(path.read_bytes())
    return digest.hexdigest()[:12]


def _source_fingerprint(spark: SparkSession, source_dir: str) -> str:
    """Changes whenever a file of the extract does, in whatever file system it lies."""
    files = [(name, *stored_files(spark, table_path(source_dir, name))) for name in SOURCE_TABLES]
    return hashlib.sha1(repr(files).encode()).hexdigest()[:12]


def warehouse_for(
    spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF, steps: Sequence[str] = STEPS
) -> Warehouse:
    """The warehouse of ``source_dir`` at ``as_of`` with the given load steps, and those they need, done.

    Steps run on first use, so a job waits for, and can fail with, only what it reads.
    """
    root = default_warehouse_root(spark, source_dir, f"{as_of}||{_code_fingerprint()}|{_source_fingerprint(spark, source_dir)}")
    wh, done = _READY.setdefault((spark.sparkContext.applicationId, root), (Warehouse(spark, root), set()))
    if not done.issuperset(steps):
        loads.load_warehouse(spark, SourceTables.read(spark, source_dir), wh, as_of, midnight(as_of), steps=steps)
        done |= loads.with_needed(steps)
    return wh


def _src(spark: SparkSession, source_dir: str) -> SourceTables:
    return SourceTables.read(spark, source_dir)


# --- warehouse loads ---------------------------------------------------------------------


def load_warehouse(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per-step audit of the warehouse load at ``as_of`` (steps already committed are reused)."""
    wh = warehouse_for(spark, source_dir, as_of)
    return loads.load_warehouse(spark, _src(spark, source_dir), wh, as_of, midnight(as_of))


def load_dim_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse_for(spark, source_dir, steps=["dim_plan"]).table("dim_plan")


def load_dim_diagnosis(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse_for(spark, source_dir, steps=["dim_diagnosis"]).table("dim_diagnosis")


def load_dim_procedure(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse_for(spark, source_dir, steps=["dim_procedure"]).table("dim_procedure")


def load_dim_member(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse_for(spark, source_dir, steps=["dim_member"]).table("dim_member")


def load_dim_provider(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse_for(spark, source_dir, steps=["dim_provider"]).table("dim_provider")


def load_fact_claim(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse_for(spark, source_dir, steps=["fact_claim"]).table("fact_claim")


def load_fact_claim_line(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse_for(spark, source_dir).table("fact_claim_line")


def claim_load_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dead letters of the header load."""
    dlq = warehouse_for(spark, source_dir, steps=["fact_claim"]).table("dlq_claim_load")
    return dlq.where(F.col("error_detail") == HEADER_ERROR_DETAIL)


def claim_line_load_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dead letters of the line load."""
    dlq = warehouse_for(spark, source_dir).table("dlq_claim_load")
    return dlq.where(F.col("error_detail") == LINE_ERROR_DETAIL)


def own_warehouse(spark: SparkSession, source_dir: str, tag: str) -> Warehouse:
    """A warehouse of ``source_dir`` for one kind of load, apart from the regular one."""
    return Warehouse(
        spark, default_warehouse_root(spark, source_dir, f"{tag}|{_code_fingerprint()}|{_source_fingerprint(spark, source_dir)}")
    )


def backfill_claim_history(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """What becomes of every claim when the dimensions hold all plan and network versions."""
    return backfill.backfill_claim_history(_src(spark, source_dir), own_warehouse(spark, source_dir, f"backfill|{as_of}"), as_of)


def refresh_changed_claims(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """How each month's figures move when claims first seen at ``FIRST_SEEN_DAY`` are brought up to date."""
    src = _src(spark, source_dir)
    dims = warehouse_for(spark, source_dir, as_of, ["dim_date", "dim_member", "dim_provider"])
    wh = own_warehouse(spark, source_dir, f"refresh|{as_of}")
    changes.load_first_seen(wh, dims, changes.as_first_seen(src.claims, FIRST_SEEN_DAY), midnight(FIRST_SEEN_DAY))
    return changes.refresh_changed_claims(wh, dims, src.claims, midnight(as_of))


def stream_dlq_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcome of every claim rejected at the first of ``REPLAY_DATES`` when it is looked up again at the last."""
    src = _src(spark, source_dir)
    after = lambda dates: {t: loads.replay_dimension(spark, src, t, dates) for t in ("dim_member", "dim_provider")}
    return reject_retry.replay_rejects(
        own_warehouse(spark, source_dir, "rejects"), src, lambda: after(REPLAY_DATES[:1]), lambda: after(REPLAY_DATES), midnight(REPLAY_DATES[-1])
    )


def replay_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """A warehouse rebuilt by loading at each of ``REPLAY_DATES`` in turn."""
    root = default_warehouse_root(
        spark, source_dir, f"replay|{REPLAY_DATES}|{_code_fingerprint()}|{_source_fingerprint(spark, source_dir)}"
    )
    return Warehouse(spark, root)


def replay_warehouse_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-load, per-step audits of the replayed loads."""
    wh = replay_warehouse(spark, source_dir)
    return loads.replay_warehouse_loads(spark, _src(spark, source_dir), wh, REPLAY_DATES)


def retry_claim_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims that an earlier one of the replayed loads rejected and that the dimensions after the last one resolve."""
    replay_warehouse_loads(spark, source_dir)
    wh = replay_warehouse(spark, source_dir)
    names = ("dim_member", "dim_provider")
    return loadable_rejects(
        wh.table("dlq_claim_load"), wh.table("fact_claim"), _src(spark, source_dir).claims, *map(wh.table, names)
    )


def replay_dim_member_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Member dimension with all versions after Type 2 loads at each of ``REPLAY_DATES``."""
    return loads.replay_dimension(spark, _src(spark, source_dir), "dim_member", REPLAY_DATES)


def replay_dim_provider_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Provider dimension with all versions after Type 2 loads at each of ``REPLAY_DATES``."""
    return loads.replay_dimension(spark, _src(spark, source_dir), "dim_provider", REPLAY_DATES)


# --- staging and lookups -------------------------------------------------------------------


def latest_plan_per_member(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.latest_plan_per_member(_src(spark, source_dir).member_plan_history)


def latest_network_status_per_provider(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.latest_network_status_per_provider(_src(spark, source_dir).provider_network_history)


def stage_members(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return dimensions.stage_members(src.members, src.member_plan_history, src.plan_types)


def stage_providers(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return dimensions.stage_providers(src.providers, src.provider_network_history)


def claims_after_watermark(spark: SparkSession, source_dir: str, watermark: dt.date = WATERMARK_EXAMPLE) -> DataFrame:
    return incremental_slice(_src(spark, source_dir).claims, watermark)


def claim_member_version_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each claim with the member version valid on its service date (NULLs when none)."""
    claims = _src(spark, source_dir).claims.select("claim_id", "member_id", "service_date")
    versions = warehouse_for(spark, source_dir, steps=["dim_member"]).table("dim_member").where(F.col("member_key") > 0)
    versions = versions.select("member_id", F.col("effective_start").alias("version_start"), F.col("effective_end").alias("version_end"))
    found = point_in_time_lookup(
        claims,
        versions,
        natural_key="member_id",
        on_date="service_date",
        take=["version_start", "version_end"],
        start="version_start",
        end="version_end",
    )
    return found.select("claim_id", "member_id", "service_date", "version_start", "version_end")


def line_code_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Procedure and diagnosis keys of every claim line, -1 for NULL or unknown codes."""
    wh = warehouse_for(spark, source_dir, steps=["dim_procedure", "dim_diagnosis"])
    lines = _src(spark, source_dir).claim_lines.select("claim_line_id", "procedure_code", "diagnosis_code")
    keyed = lookup_or_unknown(
        lines, wh.table("dim_procedure"), code="procedure_code", dim_code="procedure_code", key="procedure_key"
    )
    keyed = lookup_or_unknown(
        keyed, wh.table("dim_diagnosis"), code="diagnosis_code", dim_code="diagnosis_code", key="diagnosis_key"
    )
    return keyed.select("claim_line_id", "procedure_key", "diagnosis_key")


def new_claim_lines_only(spark: SparkSession, source_dir: str, loaded_through: dt.date = WATERMARK_EXAMPLE) -> DataFrame:
    """Claim lines not yet loaded, where lines of claims processed by ``loaded_through`` are."""
    src = _src(spark, source_dir)
    done_claims = src.claims.where(F.col("processed_date") <= F.lit(loaded_through)).select("claim_id")
    loaded = src.claim_lines.join(done_claims, "claim_id", "left_semi").select("claim_id", "line_number")
    return new_rows_only(src.claim_lines, loaded, ["claim_id", "line_number"])


def assign_surrogate_keys(spark: SparkSession, source_dir: str, max_key: int = 1000) -> DataFrame:
    """Dense keys above ``max_key`` for every member, in member-id order."""
    members = _src(spark, source_dir).members.select("member_id")
    return assign_keys(members, "member_key", ["member_id"], max_key).select("member_id", "member_key")


def sample_exact(spark: SparkSession, source_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    return sample_rows(_src(spark, source_dir).members, n, seed)


# --- analytics -----------------------------------------------------------------------------


def top_providers_yoy(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return analytics.top_providers_yoy(warehouse_for(spark, source_dir, as_of, HEADER_STEPS), as_of)


def diagnosis_category_spend(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return analytics.diagnosis_category_spend(warehouse_for(spark, source_dir, as_of), as_of)


def member_utilization_by_plan(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return analytics.member_utilization_by_plan(warehouse_for(spark, source_dir, as_of, HEADER_STEPS), as_of)


def denial_rate_by_specialty(
    spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF, min_claims: int = 100
) -> DataFrame:
    return analytics.denial_rate_by_specialty(warehouse_for(spark, source_dir, as_of, HEADER_STEPS), as_of, min_claims)


def network_cost_comparison(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return analytics.network_cost_comparison(warehouse_for(spark, source_dir, as_of, HEADER_STEPS), as_of)


def monthly_volume_trend(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return analytics.monthly_volume_trend(warehouse_for(spark, source_dir, as_of, HEADER_STEPS), as_of)


def cohort_first_year(spark: SparkSession, source_dir: str, min_year: int = 2022) -> DataFrame:
    return analytics.cohort_first_year(warehouse_for(spark, source_dir, steps=HEADER_STEPS), min_year)


def provider_ytd_cumulative(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return analytics.provider_ytd_cumulative(warehouse_for(spark, source_dir, as_of, HEADER_STEPS), as_of)


def refresh_monthly_summary(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return summary.refresh_monthly_summary(warehouse_for(spark, source_dir, as_of, HEADER_STEPS), as_of)


def approx_network_cost_comparison(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return analytics.network_cost_comparison(warehouse_for(spark, source_dir, as_of, HEADER_STEPS), as_of, approx=True)


def approx_diagnosis_category_spend(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return analytics.diagnosis_category_spend(warehouse_for(spark, source_dir, as_of), as_of, approx=True)


def approx_member_utilization_by_plan(
    spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    return analytics.member_utilization_by_plan(warehouse_for(spark, source_dir, as_of, HEADER_STEPS), as_of, approx=True)


def approx_cohort_median(spark: SparkSession, source_dir: str, min_year: int = 2022) -> DataFrame:
    return analytics.cohort_first_year(warehouse_for(spark, source_dir, steps=HEADER_STEPS), min_year, approx=True)


# --- quality -------------------------------------------------------------------------------


def fact_claim_fk_valid(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.fact_claim_fk_valid(warehouse_for(spark, source_dir, steps=["fact_claim"]))


def fact_claim_paid_vs_allowed(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.fact_claim_paid_vs_allowed(warehouse_for(spark, source_dir, steps=["fact_claim"]))


def dim_member_scd2_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dim_member_scd2_integrity(warehouse_for(spark, source_dir, steps=["dim_member"]))


def dim_provider_scd2_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dim_provider_scd2_integrity(warehouse_for(spark, source_dir, steps=["dim_provider"]))


def fact_line_claim_fk(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.fact_line_claim_fk(warehouse_for(spark, source_dir))


def orphan_procedure_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.orphan_procedure_codes(warehouse_for(spark, source_dir))


def provider_anachronistic_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.provider_anachronistic_claims(warehouse_for(spark, source_dir, steps=["fact_claim"]))


def quality_report(spark: SparkSession, source_dir: str, threshold: float = 99.0) -> DataFrame:
    return quality.quality_report(warehouse_for(spark, source_dir), threshold)


def dlq_summary(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return quality.dlq_summary(warehouse_for(spark, source_dir, as_of), as_of)


def source_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.source_row_counts(_src(spark, source_dir))


def open_plan_rows_per_member(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.open_plan_rows_per_member(_src(spark, source_dir).member_plan_history)


def resubmitted_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.resubmitted_claims(_src(spark, source_dir).claims)


def repeated_claim_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.repeated_claim_lines(_src(spark, source_dir).claim_lines)


def reconcile_claim_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return quality.reconcile_claim_totals(src.claims, src.claim_lines)


def source_length_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.source_length_violations(_src(spark, source_dir))


def cost_per_member_month(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return costs.cost_per_member_month(src.member_plan_history, src.plan_types, src.claims)


def provider_price_index(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return costs.provider_price_index(src.claim_lines, src.claims)


def estimate_unpaid_claims(spark: SparkSession, source_dir: str, valued_on: dt.date = LAST_CLOSED_DAY) -> DataFrame:
    return costs.estimate_unpaid_claims(_src(spark, source_dir).claims, valued_on)


def care_episodes(spark: SparkSession, source_dir: str, max_gap: int = 30) -> DataFrame:
    return members.care_episodes(_src(spark, source_dir).claims, max_gap)


def plan_change_survival(spark: SparkSession, source_dir: str, observed_until: dt.date = DEFAULT_AS_OF) -> DataFrame:
    src = _src(spark, source_dir)
    return members.plan_change_survival(src.member_plan_history, src.plan_types, observed_until)


def member_360(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    src = _src(spark, source_dir)
    return members.member_360(src.members, src.member_plan_history, src.claims, src.claim_lines, as_of)


def member_out_of_pocket(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return members.member_out_of_pocket(src.claims, src.member_plan_history, src.plan_types)


def deidentified_claims(spark: SparkSession, source_dir: str, least: int = 11) -> DataFrame:
    src = _src(spark, source_dir)
    return members.deidentified_claims(src.members, src.claims, least)


def forecast_member_cost(spark: SparkSession, source_dir: str, day: dt.date = FORECAST_DAY) -> DataFrame:
    src = _src(spark, source_dir)
    return members.forecast_member_cost(src.members, src.claims, day)


def members_seen_in_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members seen per specialty in periods of 1, 3 and 12 months, told from stored daily summaries alone."""
    src, wh = _src(spark, source_dir), own_warehouse(spark, source_dir, "seen members")
    networks.store_seen_members(wh, src.claims, src.providers, "all claims")
    return networks.members_seen_in_period(wh.table("seen_members"))


def central_providers(spark: SparkSession, source_dir: str) -> DataFrame:
    return networks.central_providers(_src(spark, source_dir).claims)


def procedures_billed_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return networks.procedures_billed_together(_src(spark, source_dir).claim_lines)


def provider_billing_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    return networks.provider_billing_shifts(_src(spark, source_dir).claims)


def source_constraint_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.source_constraint_violations(spark, _src(spark, source_dir))


# --- synthetic data ---------------------------------------------------------------------------


def _like(df: DataFrame, template: DataFrame) -> DataFrame:
    """``df`` with the columns and types of ``template``."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in template.schema.fields])


def generate_claims(
    spark: SparkSession, source_dir: str, scale: float = 1.0, seed: int = 42, as_of: dt.date = generate.GENERATION_DATE
) -> DataFrame:
    """Synthetic claim headers drawn over the extract's members and providers."""
    src = _src(spark, source_dir)
    return _like(generate.generate_claims(spark, src.members, src.providers, scale, seed, as_of), src.claims)


def allocate_claim_lines(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    """Lines for every claim header of the extract, with evenly split amounts and drawn codes."""
    src = _src(spark, source_dir)
    return generate.allocate_claim_lines(src.claims, src.procedure_codes, src.diagnosis_codes, seed)


def generate_histories(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    """Plan and network histories generated for the extract's members and providers, as one
    long table: ``history`` ('member_plan' or 'provider_network'), row id, entity id, the
    plan or network status, and the validity dates."""
    src = _src(spark, source_dir)
    plans, network = generate.generate_histories(src.members, src.providers, src.plan_types, seed)
    return plans.select(
        F.lit("member_plan").alias("history"),
        F.col("member_plan_id").alias("history_id"),
        F.col("member_id").alias("entity_id"),
        F.col("plan_id").alias("value"),
        "effective_date",
        "end_date",
    ).unionByName(
        network.select(
            F.lit("provider_network").alias("history"),
            F.col("provider_network_id").alias("history_id"),
            F.col("provider_id").alias("entity_id"),
            F.col("network_status").alias("value"),
            "effective_date",
            "end_date",
        )
    )


def generate_source_data(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    """Write a whole synthetic extract as large as the given one (scale = its claims / 2,000,000)
    to a new folder of the shared folder; returns each table's row count and where it lies."""
    claims = _src(spark, source_dir).claims.count()
    data = generate.generate_source_data(spark, claims / generate.CLAIMS_PER_SCALE, seed)
    folder = f"{shared_dir(spark)}/claimstar/generated-{uuid.uuid4().hex}"
    generate.write_source_data(data, folder)
    counts = quality.source_row_counts(SourceTables.read(spark, folder))
    return counts.withColumn("path", F.concat(F.lit(f"{folder}/"), counts.columns[0], F.lit(".parquet")))


# --- streaming --------------------------------------------------------------------------------


def stream_sink(
    spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF, steps: Sequence[str] = loads.NEEDS["fact_claim"]
) -> claims_stream.ClaimStreamSink:
    """The streaming target for ``source_dir``, resolving against the warehouse dimensions at ``as_of``."""
    dims = warehouse_for(spark, source_dir, as_of, steps)
    root = default_warehouse_root(
        spark, source_dir, f"stream|{as_of}|{_code_fingerprint()}|{_source_fingerprint(spark, source_dir)}"
    )
    return claims_stream.ClaimStreamSink(Warehouse(spark, root), dims, as_of)


def stream_fact_claim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Header facts after streaming every claim file of ``source_dir``."""
    sink = stream_sink(spark, source_dir)
    claims_stream.stream_claims(spark, source_dir, sink)
    return sink.target.table("fact_claim")


def stream_fact_claim_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line facts after streaming the claims and then the claim lines of ``source_dir``."""
    sink = stream_sink(spark, source_dir, steps=STEPS[:6])
    claims_stream.stream_claims(spark, source_dir, sink)
    claims_stream.stream_claim_lines(spark, source_dir, sink)
    sink.flush()
    return sink.target.table("fact_claim_line")


def stream_monthly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly summary as maintained by the header stream."""
    sink = stream_sink(spark, source_dir)
    claims_stream.stream_claims(spark, source_dir, sink)
    return summary.read_monthly_summary(sink.target)
