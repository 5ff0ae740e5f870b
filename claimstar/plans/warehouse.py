"""The warehouse load: calendar, dimensions and facts in dependency order.

``load_warehouse`` runs eight steps. Each step reads the published state,
computes its table(s), checks constraints and publishes through the commit log
in one go, recording its audit counts with the commit. Re-running a load with
the same ``as_of`` and ``load_ts`` skips the steps already committed and
repeats the one that was interrupted, so a stopped run finishes with exactly
the tables of an uninterrupted one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from claimstar.operators.constraints import ConstraintViolation
from claimstar.operators.lookup import EPOCH
from claimstar.plans import dimensions as dims
from claimstar.plans.calendar import CALENDAR_END, CALENDAR_START, build_dim_date
from claimstar.plans.facts import load_fact_claim, load_fact_claim_line
from claimstar.sources.schemas import WAREHOUSE_SCHEMAS
from claimstar.sources.source import SourceTables
from claimstar.sources.store import TableWrite, Warehouse

STEPS = (
    "dim_date",
    "dim_plan",
    "dim_diagnosis",
    "dim_procedure",
    "dim_member",
    "dim_provider",
    "fact_claim",
    "fact_claim_line",
)

# Steps whose tables a step reads.
NEEDS = {
    "fact_claim": ("dim_date", "dim_member", "dim_provider"),
    "fact_claim_line": ("fact_claim", "dim_procedure", "dim_diagnosis"),
}

# Steps of one wave only read tables that earlier waves publish, so a wave's
# steps run as concurrent Spark jobs; waves run in order.
WAVES = (STEPS[:6], ("fact_claim",), ("fact_claim_line",))

AUDIT_SCHEMA = StructType(
    [
        StructField("step", StringType(), False),
        StructField("rows_written", LongType(), False),
        StructField("rows_rejected", LongType(), False),
    ]
)

REPLAY_AUDIT_SCHEMA = StructType([StructField("load_date", DateType(), False)] + AUDIT_SCHEMA.fields)

DEFAULT_AS_OF = dt.date(2026, 7, 3)


def midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day)


def with_needed(steps: Sequence[str]) -> set[str]:
    """``steps`` and every step they depend on."""
    needed = set(steps)
    for step in steps:
        needed |= with_needed(NEEDS.get(step, ()))
    return needed


def load_id_for(as_of: dt.date, load_ts: dt.datetime) -> str:
    return f"load-{as_of.isoformat()}-{load_ts.strftime('%Y%m%dT%H%M%S')}"


def init_warehouse(spark: SparkSession, wh: Warehouse, reset: bool = False) -> None:
    """Publish a fresh warehouse: unknown rows in the dimensions, empty calendar and facts.

    With ``reset``, an existing warehouse is emptied the same way by a new replace
    commit of every table; earlier batches stay on disk but are no longer visible.
    """
    if wh.commits() and not reset:
        return

    tables: dict[str, DataFrame | None] = {name: None for name in WAREHOUSE_SCHEMAS}
    for name in ("dim_plan", "dim_diagnosis", "dim_procedure", "dim_member", "dim_provider"):
        tables[name] = dims.unknown_only(spark, name)
    load_id = f"init-{len(wh.load_ids())}" if reset else "init"
    wh.init_tables(tables, load_id)


def _run_step(
    wh: Warehouse,
    src: SourceTables,
    step: str,
    load_id: str,
    as_of: dt.date,
    load_ts: dt.datetime,
    calendar: tuple[dt.date, dt.date],
) -> tuple[int, int]:
    spark = wh.spark
    if step == "dim_date":
        existing = wh.table("dim_date")
        full, inserted = build_dim_date(spark, existing, *calendar)
        n = inserted.count()
        writes = [TableWrite("dim_date", full)] if n else []
        wh.publish(load_id, step, writes, rows_written=n)
        return n, 0
    if step in ("dim_plan", "dim_diagnosis", "dim_procedure", "dim_member", "dim_provider"):
        current = wh.table(step)
        if step == "dim_plan":
            new_dim, inserted = dims.load_dim_plan(current, src.plan_types)
        elif step == "dim_diagnosis":
            new_dim, inserted = dims.load_dim_diagnosis(current, src.diagnosis_codes)
        elif step == "dim_procedure":
            new_dim, inserted = dims.load_dim_procedure(current, src.procedure_codes)
        elif step == "dim_member":
            staged = dims.stage_members(src.members, src.member_plan_history, src.plan_types)
            new_dim, inserted = dims.load_dim_member(current, staged, as_of)
        else:
            staged = dims.stage_providers(src.providers, src.provider_network_history)
            new_dim, inserted = dims.load_dim_provider(current, staged, as_of)
        # Materialize the new version once: the checks, the count and the write share it.
        new_dim = new_dim.checkpoint(eager=True)
        dims.check_dimension(new_dim, step)
        before = wh.table_rows(step)
        n = new_dim.count() - (current.count() if before is None else before)
        wh.publish(load_id, step, [TableWrite(step, new_dim)], rows_written=n)
        return n, 0
    if step == "fact_claim":
        result = load_fact_claim(
            wh.table("fact_claim"), src.claims, wh.table("dim_member"), wh.table("dim_provider"),
            wh.table("dim_date"), wh.table("dlq_claim_load"), load_ts,
            hwm=wh.loaded_through("fact_claim") or EPOCH,
            key_after=wh.max_key("fact_claim"),
            dlq_after=wh.max_key("dlq_claim_load"),
        )
    else:
        result = load_fact_claim_line(
            wh.table("fact_claim_line"), src.claim_lines, src.claims, wh.table("fact_claim"),
            wh.table("dim_procedure"), wh.table("dim_diagnosis"), wh.table("dim_date"),
            wh.table("dlq_claim_load"), load_ts,
            hwm=wh.loaded_through("fact_claim_line") or EPOCH,
            key_after=wh.max_key("fact_claim_line"),
            dlq_after=wh.max_key("dlq_claim_load"),
        )
    wh.publish(
        load_id,
        step,
        [TableWrite(step, result.facts, "append"), TableWrite("dlq_claim_load", result.rejects, "append")],
        rows_written=result.rows_written,
        rows_rejected=result.rows_rejected,
        watermark=result.watermark.isoformat(),
    )
    return result.rows_written, result.rows_rejected


def load_warehouse(
    spark: SparkSession,
    src: SourceTables,
    wh: Warehouse,
    as_of: dt.date = DEFAULT_AS_OF,
    load_ts: dt.datetime | None = None,
    calendar: tuple[dt.date, dt.date] = (CALENDAR_START, CALENDAR_END),
    steps: Sequence[str] = STEPS,
) -> DataFrame:
    """Run (or resume) the load; returns ``step, rows_written, rows_rejected``.

    With ``steps``, only those and the steps they depend on run; a later call can add the others.
    """
    wanted = with_needed(steps)
    load_ts = load_ts or midnight(as_of)
    if not wh.commits():
        init_warehouse(spark, wh)
    load_id = load_id_for(as_of, load_ts)
    counts: dict[str, tuple[int, int]] = {}
    for wave in WAVES:
        pending = []
        for step in (s for s in wave if s in wanted):
            done = wh.step_commits(load_id, step)
            if done:
                counts[step] = (int(done[0]["rows_written"]), int(done[0]["rows_rejected"]))
            else:
                pending.append(step)
        with ThreadPoolExecutor(max_workers=max(1, len(pending))) as pool:
            futures = {
                step: pool.submit(_run_step, wh, src, step, load_id, as_of, load_ts, calendar) for step in pending
            }
            for step, future in futures.items():
                counts[step] = future.result()
    audit = [(step, *counts[step]) for step in STEPS if step in wanted]
    return spark.createDataFrame(audit, AUDIT_SCHEMA)


def extract_for_load(src: SourceTables, day: dt.date) -> SourceTables:
    """The extract as a load at ``day`` has to see it.

    It holds all claim lines: the line step takes those of the claims it sees anyway, so
    picking them here would only shuffle every line once more.
    """
    return replace(src.as_seen_at(day), claim_lines=src.claim_lines)


def replay_warehouse_loads(
    spark: SparkSession,
    src: SourceTables,
    wh: Warehouse,
    load_dates: Sequence[dt.date],
    calendar: tuple[dt.date, dt.date] = (CALENDAR_START, CALENDAR_END),
) -> DataFrame:
    """Run the load at each date in order, each seeing the extract as it stood then."""
    rows = []
    for day in load_dates:
        audit = load_warehouse(spark, extract_for_load(src, day), wh, day, midnight(day), calendar).collect()
        rows += [(day, r["step"], r["rows_written"], r["rows_rejected"]) for r in audit]
    return spark.createDataFrame(rows, REPLAY_AUDIT_SCHEMA)


def replay_dimension(spark: SparkSession, src: SourceTables, table: str, load_dates: Sequence[dt.date]) -> DataFrame:
    """A Type 2 dimension (``dim_member`` or ``dim_provider``) after loading it at each date in
    turn from its unknown row, each load seeing the extract as it stood then.

    A provider load that would close a version with no business date stops the
    replay, and the result is the state before it. Any other broken constraint
    raises. Each state is checkpointed, which keeps the plan short however many dates there are.
    """
    dim = dims.unknown_only(spark, table)
    for day in load_dates:
        seen = src.as_seen_at(day)
        if table == "dim_member":
            staged = dims.stage_members(seen.members, seen.member_plan_history, seen.plan_types)
            new_dim, _ = dims.load_dim_member(dim, staged, day)
        else:
            staged = dims.stage_providers(seen.providers, seen.provider_network_history)
            new_dim, _ = dims.load_dim_provider(dim, staged, day)
        new_dim = new_dim.checkpoint(eager=True)
        try:
            dims.check_dimension(new_dim, table)
        except ConstraintViolation as violation:
            if table == "dim_provider" and all(b[:2] == ("not_null", "effective_end") for b in violation.broken):
                break
            raise
        dim = new_dim
    return dim


def line_watermark(wh: Warehouse) -> str | None:
    """The watermark the latest committed line load used."""
    marks = [r["watermark"] for r in wh.commits() if r["step"] == "fact_claim_line" and r["watermark"]]
    return marks[-1] if marks else None
