"""Incremental fact loads: claim headers and claim lines, with a dead-letter queue.

Each load stages the source rows processed after the fact's watermark, resolves
dimension keys, routes unresolved rows to the dead-letter queue (DLQ) and
returns the fact rows and DLQ rows to publish together. Staged rows are stored
once, in key order with the rejects of each partition last, so both outputs are
numbered from that one copy and the checks read it too.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimstar.functions.columns import date_key
from claimstar.operators.constraints import ConstraintViolation, require_valid
from claimstar.operators.joins import broadcast_if_small
from claimstar.operators.keys import max_key, number_rows, ordered_rows, range_partitioned, stored_in_order
from claimstar.operators.lookup import (
    incremental_slice,
    lookup_or_unknown,
    new_rows_only,
    payload_json,
    point_in_time_lookup,
    route_rejects,
    watermark,
)
from claimstar.sources.schemas import DLQ_CLAIM_LOAD, FACT_CLAIM, FACT_CLAIM_LINE

HEADER_ERROR_DETAIL = "Claim header missing dimension key"
LINE_ERROR_DETAIL = "Claim line missing fact_claim parent key - claim header not loaded yet"

HEADER_STAGE_COLUMNS = [
    "claim_id", "date_key", "member_key", "provider_key", "service_date", "processed_date",
    "claim_type", "claim_status", "denial_reason", "total_billed", "total_allowed", "total_paid",
    "member_liability", "line_count", "error_type",
]
LINE_STAGE_COLUMNS = [
    "claim_key", "claim_id", "claim_line_number", "date_key", "procedure_key", "diagnosis_key",
    "service_date", "place_of_service", "units", "billed_amount", "allowed_amount", "paid_amount",
    "member_amount", "error_type",
]

# Why a claim is rejected; the first that holds counts.
LOOKUP_ERRORS = [("MISSING_MEMBER", "member_key IS NULL"), ("MISSING_PROVIDER", "provider_key IS NULL")]
MISSING_HEADER = [("MISSING_CLAIM", "claim_key IS NULL")]
LINE_ORDER = ["claim_id", "claim_line_number"]


@dataclass
class FactLoad:
    """What a fact load publishes: fact rows, DLQ rows, their counts and the watermark used."""

    facts: DataFrame
    rejects: DataFrame
    rows_written: int
    rows_rejected: int
    watermark: dt.date


def _real_versions(dim: DataFrame, key: str) -> DataFrame:
    return dim.where(F.col(key) > 0)


def stage_claims(claims: DataFrame, dim_member: DataFrame, dim_provider: DataFrame) -> DataFrame:
    """Claims with the member and provider versions valid on their service date and an
    ``error_type``: MISSING_MEMBER before MISSING_PROVIDER."""
    staged = point_in_time_lookup(
        claims, _real_versions(dim_member, "member_key"),
        natural_key="member_id", on_date="service_date", take=["member_key"],
    )
    staged = point_in_time_lookup(
        staged, _real_versions(dim_provider, "provider_key"),
        natural_key="provider_id", on_date="service_date", take=["provider_key"],
    )
    staged = staged.withColumn("date_key", date_key("service_date"))
    return route_rejects(staged, LOOKUP_ERRORS)


def stored_stage(staged: DataFrame, order_by: list[str], ranged: bool = False) -> DataFrame:
    """Staged rows stored once: in key order, the loadable ones of each partition before its rejects.

    Rows that are ``ranged`` lie in ranges of the first columns of ``order_by`` already and stay where they are.
    """
    return (stored_in_order if ranged else ordered_rows)(staged, order_by, last=F.col("error_type").isNotNull())


def dlq_rows(staged: DataFrame, detail: str, payload: list, start_after: int, created_at) -> DataFrame:
    """DLQ rows for the rows of :func:`stored_stage` that carry an ``error_type``."""
    bad = staged.where(F.col("error_type").isNotNull()).select(
        "claim_id",
        "error_type",
        F.lit(detail).alias("error_detail"),
        payload_json(payload).alias("source_payload"),
        F.lit(created_at).cast("timestamp_ntz").alias("created_at"),
        "_kpid",
        "_kmid",
    )
    return number_rows(bad, "dlq_id", start_after).select(*DLQ_CLAIM_LOAD.fieldNames())


def _date_keys_missing(rows: DataFrame, dim_date: DataFrame) -> int:
    calendar = broadcast_if_small(dim_date.select("date_key"))
    return rows.select("date_key").join(calendar, "date_key", "left_anti").limit(1).count()


def load_fact_claim(
    fact: DataFrame,
    claims: DataFrame,
    dim_member: DataFrame,
    dim_provider: DataFrame,
    dim_date: DataFrame,
    dlq: DataFrame,
    load_ts: dt.datetime,
    hwm: dt.date | None = None,
    key_after: int | None = None,
    dlq_after: int | None = None,
) -> FactLoad:
    """Stage claims processed after the watermark and split them into facts and rejects.

    ``hwm``, ``key_after`` and ``dlq_after`` (watermark, largest claim key, largest
    DLQ id) are scanned from ``fact`` and ``dlq`` when not given; the warehouse load
    passes them from its commit log instead.

    Raises :class:`ConstraintViolation` when a claim is already loaded, matches two
    versions, falls outside the calendar or breaks a not-null column.
    """
    hwm = watermark(fact) if hwm is None else hwm
    staged = stage_claims(incremental_slice(claims, hwm), dim_member, dim_provider)
    staged = stored_stage(staged.select(*HEADER_STAGE_COLUMNS), ["claim_id"])
    return split_staged_claims(staged, fact, dim_date, dlq, load_ts, hwm, key_after, dlq_after)


def split_staged_claims(
    staged: DataFrame,
    fact: DataFrame,
    dim_date: DataFrame,
    dlq: DataFrame,
    load_ts: dt.datetime,
    hwm: dt.date,
    key_after: int | None = None,
    dlq_after: int | None = None,
) -> FactLoad:
    """Key the loadable staged claims and the rejects, then check them before publishing.

    ``staged`` comes from :func:`stored_stage`.
    """
    good = staged.where(F.col("error_type").isNull()).drop("error_type")
    key_after = max_key(fact, "claim_key") if key_after is None else key_after
    dlq_after = max_key(dlq, "dlq_id") if dlq_after is None else dlq_after
    facts = number_rows(good, "claim_key", key_after)
    facts = facts.withColumn("etl_loaded_at", F.lit(load_ts).cast("timestamp_ntz")).select(
        *[F.col(f.name).cast(f.dataType) for f in FACT_CLAIM.fields]
    )
    rejects = dlq_rows(staged, HEADER_ERROR_DETAIL, HEADER_STAGE_COLUMNS, dlq_after, load_ts)

    require_valid(
        "fact_claim",
        facts,
        not_null=[f.name for f in FACT_CLAIM.fields if not f.nullable],
        unique=[["claim_id"], ["claim_key"]],
    )
    if not good.select("claim_id").join(fact.select("claim_id"), "claim_id", "left_semi").isEmpty():
        raise ConstraintViolation("fact_claim: a staged claim_id is already loaded")
    if _date_keys_missing(good, dim_date):
        raise ConstraintViolation("fact_claim: a service date lies outside dim_date")
    return FactLoad(facts, rejects, facts.count(), rejects.count(), hwm)


def loadable_rejects(
    dlq: DataFrame, fact: DataFrame, claims: DataFrame, dim_member: DataFrame, dim_provider: DataFrame
) -> DataFrame:
    """Rejected claims whose member and provider versions exist by now, with the keys they would get.

    The watermark never returns to a rejected claim, so these stay out of the facts
    until they are loaded again. A claim rejected more than once appears once;
    claims that are in ``fact`` already do not appear.
    """
    rejected = dlq.where(F.col("error_detail") == HEADER_ERROR_DETAIL).select("claim_id")
    looked_up = claims.select("claim_id", "member_id", "provider_id", "service_date")
    waiting = new_rows_only(looked_up.join(rejected, "claim_id", "left_semi"), fact, ["claim_id"])
    # Stored once: the lookups in a large dimension read these claims several times.
    staged = stage_claims(waiting.checkpoint(eager=True), dim_member, dim_provider)
    return staged.where(F.col("error_type").isNull()).select("claim_id", "date_key", "member_key", "provider_key")


def stage_claim_lines(
    claim_lines: DataFrame,
    claims: DataFrame,
    fact_line: DataFrame,
    fact_claim: DataFrame,
    dim_procedure: DataFrame,
    dim_diagnosis: DataFrame,
    hwm: dt.date,
) -> DataFrame:
    """Lines of claims processed after the watermark that are not loaded yet, with their
    header key (MISSING_CLAIM when the header is not in the fact) and code keys.

    The lines lie in ranges of claim ids, ready for :func:`stored_in_order`. What is known
    of their claims is sent to the same ranges, so the lines are shuffled once, not once
    for the lookups and again for the numbering.
    """
    lines = with_code_keys(claim_lines.where(F.col("claim_id").isNotNull()), dim_procedure, dim_diagnosis)
    known = [
        incremental_slice(claims, hwm).select("claim_id", F.lit(True).alias("_fresh")),
        fact_claim.select("claim_id", "claim_key"),
        fact_line.select("claim_id", "claim_line_number", F.lit(True).alias("_loaded")),
    ]
    together = lines.drop("procedure_code", "diagnosis_code").withColumn("_line", F.lit(True))
    for rows in known:
        together = together.unionByName(rows, allowMissingColumns=True)
    # One local sort serves both windows.
    together = range_partitioned(together, ["claim_id"]).sortWithinPartitions(*LINE_ORDER)
    same_claim, same_line = Window.partitionBy("claim_id"), Window.partitionBy(*LINE_ORDER)
    marked = together.withColumns(
        {
            "claim_key": F.max("claim_key").over(same_claim),
            "_fresh": F.max("_fresh").over(same_claim),
            "_loaded": F.max("_loaded").over(same_line),
        }
    )
    staged = marked.where("_line AND _fresh AND _loaded IS NULL")
    return route_rejects(staged, MISSING_HEADER).select(*LINE_STAGE_COLUMNS)


def with_code_keys(lines: DataFrame, dim_procedure: DataFrame, dim_diagnosis: DataFrame) -> DataFrame:
    """Source lines with the columns of the line fact that need no header, and their codes."""
    keyed = lookup_or_unknown(
        lines, dim_procedure, code="procedure_code", dim_code="procedure_code", key="procedure_key", unknown=-1
    )
    keyed = lookup_or_unknown(
        keyed, dim_diagnosis, code="diagnosis_code", dim_code="diagnosis_code", key="diagnosis_key", unknown=-1
    )
    return keyed.select(
        *(["claim_key"] if "claim_key" in lines.columns else []),
        "claim_id",
        F.col("line_number").alias("claim_line_number"),
        date_key("service_date").alias("date_key"),
        "procedure_key",
        "diagnosis_key",
        "service_date",
        "place_of_service",
        "units",
        "billed_amount",
        "allowed_amount",
        "paid_amount",
        "member_amount",
        "procedure_code",
        "diagnosis_code",
    )


def attach_line_keys(
    lines: DataFrame, fact_claim: DataFrame, dim_procedure: DataFrame, dim_diagnosis: DataFrame
) -> DataFrame:
    """Source lines with their header's ``claim_key`` (NULL gives MISSING_CLAIM) and code keys."""
    headed = lines.join(fact_claim.select("claim_id", "claim_key"), "claim_id", "left")
    return route_rejects(with_code_keys(headed, dim_procedure, dim_diagnosis), MISSING_HEADER)


def line_payload_columns():
    """Staged-line fields in the DLQ payload; unmatched codes show as JSON null there."""
    return [
        F.col(c) if c not in ("procedure_key", "diagnosis_key") else F.when(F.col(c) > 0, F.col(c)).alias(c)
        for c in LINE_STAGE_COLUMNS
    ]


def load_fact_claim_line(
    fact_line: DataFrame,
    claim_lines: DataFrame,
    claims: DataFrame,
    fact_claim: DataFrame,
    dim_procedure: DataFrame,
    dim_diagnosis: DataFrame,
    dim_date: DataFrame,
    dlq: DataFrame,
    load_ts: dt.datetime,
    hwm: dt.date | None = None,
    key_after: int | None = None,
    dlq_after: int | None = None,
) -> FactLoad:
    """Stage new lines of claims processed after the line watermark; lines whose header
    is not in ``fact_claim`` become MISSING_CLAIM rejects. Raises on a NULL in a
    not-null column or a date outside the calendar."""
    hwm = watermark(fact_line) if hwm is None else hwm
    staged = stage_claim_lines(claim_lines, claims, fact_line, fact_claim, dim_procedure, dim_diagnosis, hwm)
    staged = stored_stage(staged, LINE_ORDER, ranged=True)
    return split_staged_lines(staged, fact_line, dim_date, dlq, load_ts, hwm, key_after, dlq_after)


def split_staged_lines(
    staged: DataFrame,
    fact_line: DataFrame,
    dim_date: DataFrame,
    dlq: DataFrame,
    load_ts: dt.datetime,
    hwm: dt.date,
    key_after: int | None = None,
    dlq_after: int | None = None,
) -> FactLoad:
    """Key the loadable staged lines and the MISSING_CLAIM rejects, then check them.

    ``staged`` comes from :func:`stored_stage`.
    """
    good = staged.where(F.col("error_type").isNull()).drop("error_type")
    key_after = max_key(fact_line, "claim_line_key") if key_after is None else key_after
    dlq_after = max_key(dlq, "dlq_id") if dlq_after is None else dlq_after
    facts = number_rows(good, "claim_line_key", key_after)
    facts = facts.withColumn("etl_loaded_at", F.lit(load_ts).cast("timestamp_ntz")).select(
        *[F.col(f.name).cast(f.dataType) for f in FACT_CLAIM_LINE.fields]
    )
    rejects = dlq_rows(staged, LINE_ERROR_DETAIL, line_payload_columns(), dlq_after, load_ts)

    require_valid(
        "fact_claim_line",
        facts,
        not_null=[f.name for f in FACT_CLAIM_LINE.fields if not f.nullable],
        unique=[["claim_id", "claim_line_number"], ["claim_line_key"]],
    )
    if _date_keys_missing(good, dim_date):
        raise ConstraintViolation("fact_claim_line: a service date lies outside dim_date")
    return FactLoad(facts, rejects, facts.count(), rejects.count(), hwm)


__all__ = [
    "FactLoad",
    "HEADER_ERROR_DETAIL",
    "LINE_ERROR_DETAIL",
    "dlq_rows",
    "load_fact_claim",
    "load_fact_claim_line",
    "attach_line_keys",
    "loadable_rejects",
    "split_staged_claims",
    "split_staged_lines",
    "stored_stage",
    "stage_claim_lines",
    "stage_claims",
]

