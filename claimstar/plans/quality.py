"""Data-quality checks over the warehouse and reports on the source extract.

Each warehouse check returns one row ``check_name, total_rows, passed, failed``.
Checks built on conditional sums give NULL ``passed``/``failed`` when nothing
qualifies; the Type 2 integrity checks count and give 0. ``quality_report``
unions the seven checks and grades each against a pass-rate threshold.
"""

from __future__ import annotations

import datetime as dt
import decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from claimstar.functions.columns import round_div
from claimstar.operators.constraints import (
    foreign_key_violations,
    not_null_violations,
    union_all,
    unique_violations,
)
from claimstar.sources.schemas import SOURCE_EXTRA_UNIQUE_KEYS, SOURCE_FOREIGN_KEYS, SOURCE_SCHEMAS, SOURCE_TEXT_LENGTHS
from claimstar.sources.source import SOURCE_TABLES, SourceTables
from claimstar.sources.store import Warehouse


def _summed_check(name: str, rows: DataFrame, passed: Column, times: Column | None = None) -> DataFrame:
    """total = rows; passed/failed = conditional sums (NULL over no rows). A row stands for ``times`` facts."""
    times = F.lit(1) if times is None else times
    return rows.agg(
        F.coalesce(F.sum(times), F.lit(0)).cast(LongType()).alias("total_rows"),
        F.sum(F.when(passed, times).otherwise(0)).cast(LongType()).alias("passed"),
        F.sum(F.when(passed, 0).otherwise(times)).cast(LongType()).alias("failed"),
    ).select(F.lit(name).alias("check_name"), "total_rows", "passed", "failed")


def _grouped(facts: DataFrame, *keys: str) -> DataFrame:
    """``keys`` and how many ``facts`` share them, so that a hot key is one row in the join that follows."""
    return facts.groupBy(*keys).agg(F.count(F.lit(1)).alias("facts"))


def fact_claim_fk_valid(wh: Warehouse) -> DataFrame:
    """Header facts whose date, member and provider keys are all positive."""
    fc = wh.table("fact_claim")
    ok = (F.col("date_key") > 0) & (F.col("member_key") > 0) & (F.col("provider_key") > 0)
    return _summed_check("fact_claim_fk_valid", fc, ok)


def fact_claim_paid_vs_allowed(wh: Warehouse, tolerance: decimal.Decimal = decimal.Decimal("1.05")) -> DataFrame:
    """Among Paid header facts, those paying at most ``tolerance`` x allowed (exact decimals)."""
    fc = wh.table("fact_claim").where(F.col("claim_status") == "Paid")
    ok = F.col("total_paid") <= F.col("total_allowed") * F.lit(tolerance)
    return _summed_check("fact_claim_paid_vs_allowed", fc, ok)


def _scd2_integrity(name: str, dim: DataFrame, natural_key: str) -> DataFrame:
    per_key = dim.where(F.col("is_current")).groupBy(natural_key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.count(F.lit(1)).cast(LongType()).alias("total_rows"),
        F.count_if(F.col("n") == 1).cast(LongType()).alias("passed"),
        F.count_if(F.col("n") > 1).cast(LongType()).alias("failed"),
    ).select(F.lit(name).alias("check_name"), "total_rows", "passed", "failed")


def dim_member_scd2_integrity(wh: Warehouse) -> DataFrame:
    """Members with a current row have exactly one."""
    return _scd2_integrity("dim_member_scd2_integrity", wh.table("dim_member"), "member_id")


def dim_provider_scd2_integrity(wh: Warehouse) -> DataFrame:
    """Providers with a current row have exactly one."""
    return _scd2_integrity("dim_provider_scd2_integrity", wh.table("dim_provider"), "provider_id")


def fact_line_claim_fk(wh: Warehouse) -> DataFrame:
    """Line facts whose ``claim_key`` has a header fact."""
    lines = _grouped(wh.table("fact_claim_line"), "claim_key")
    headers = wh.table("fact_claim").select(F.col("claim_key").alias("_hk")).distinct()
    joined = lines.join(headers, F.col("claim_key") == F.col("_hk"), "left")
    return _summed_check("fact_line_claim_fk", joined, F.col("_hk").isNotNull(), F.col("facts"))


def orphan_procedure_codes(wh: Warehouse) -> DataFrame:
    """Line facts resolved to a real procedure (not the unknown key -1)."""
    lines = _grouped(wh.table("fact_claim_line"), "procedure_key")
    known = lines.join(wh.dimension("dim_procedure", "procedure_key"), "procedure_key")
    return _summed_check("orphan_procedure_codes", known, F.col("procedure_key") != -1, F.col("facts"))


def provider_anachronistic_claims(wh: Warehouse) -> DataFrame:
    """Header facts whose service date is not before their provider version's start."""
    days = _grouped(wh.table("fact_claim"), "provider_key", "service_date")
    joined = days.join(wh.dimension("dim_provider", "provider_key", "effective_start"), "provider_key")
    on_time = F.col("service_date") >= F.col("effective_start")
    return _summed_check("provider_anachronistic_claims", joined, on_time, F.col("facts"))


CHECKS = {
    "fact_claim_fk_valid": fact_claim_fk_valid,
    "fact_claim_paid_vs_allowed": fact_claim_paid_vs_allowed,
    "dim_member_scd2_integrity": dim_member_scd2_integrity,
    "dim_provider_scd2_integrity": dim_provider_scd2_integrity,
    "fact_line_claim_fk": fact_line_claim_fk,
    "orphan_procedure_codes": orphan_procedure_codes,
    "provider_anachronistic_claims": provider_anachronistic_claims,
}


def quality_report(wh: Warehouse, threshold: float = 99.0) -> DataFrame:
    """The seven checks with pass rate (2 dp) and PASS/FAIL on the unrounded rate.

    Each check reads only its own columns, so the repeated scans add little to one shared scan.
    """
    checks = reduce(lambda a, b: a.unionByName(b), [check(wh) for check in CHECKS.values()])
    limit = F.lit(decimal.Decimal(str(threshold)))
    passing = (F.col("passed").cast(DecimalType(38, 0)) * F.lit(100)) >= (
        F.col("total_rows").cast(DecimalType(38, 0)) * limit
    )
    return checks.select(
        "check_name",
        F.col("total_rows").alias("total_rows_evaluated"),
        "passed",
        "failed",
        round_div("passed", "total_rows", 2, num_scale=0, factor=100).cast(DecimalType(27, 2)).alias("pass_rate_pct"),
        F.when((F.col("total_rows") > 0) & F.col("passed").isNotNull() & passing, F.lit("PASS"))
        .otherwise(F.lit("FAIL"))
        .alias("status"),
    ).orderBy("check_name")


def dlq_summary(wh: Warehouse, as_of: dt.date, days: int = 7) -> DataFrame:
    """Rejects since midnight ``days`` days before ``as_of``, by error type, most frequent first."""
    since = dt.datetime.combine(as_of - dt.timedelta(days=days), dt.time())
    dlq = wh.table("dlq_claim_load").where(F.col("created_at") >= F.lit(since).cast("timestamp_ntz"))
    return (
        dlq.groupBy("error_type")
        .agg(
            F.count(F.lit(1)).cast(LongType()).alias("error_count"),
            F.min("created_at").alias("first_occurrence"),
            F.max("created_at").alias("last_occurrence"),
        )
        .orderBy(F.col("error_count").desc(), F.col("error_type").asc_nulls_last())
    )


# --- source extract -------------------------------------------------------------------

ROW_COUNT_SCHEMA = StructType(
    [StructField("table_name", StringType(), False), StructField("row_count", LongType(), False)]
)


def source_row_counts(src: SourceTables) -> DataFrame:
    """Row count of each source table, dirty and repeated rows included, ordered by name."""
    parts = [
        src.get(name).agg(F.count(F.lit(1)).cast(LongType()).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in SOURCE_TABLES
    ]
    return reduce(lambda a, b: a.unionByName(b), parts).orderBy("table_name")


def open_plan_rows_per_member(history: DataFrame) -> DataFrame:
    """Members with more than one open (no end date) plan-history row."""
    return (
        history.where(F.col("end_date").isNull())
        .groupBy("member_id")
        .agg(F.count(F.lit(1)).cast(LongType()).alias("open_rows"))
        .where(F.col("open_rows") > 1)
    )


def source_constraint_violations(spark: SparkSession, src: SourceTables) -> DataFrame:
    """Violations of every declared source constraint: not-null, unique, foreign key."""
    parts = []
    for name in SOURCE_TABLES:
        schema = SOURCE_SCHEMAS[name]
        df = src.get(name)
        parts.append(not_null_violations(name, df, [f.name for f in schema.fields if not f.nullable]))
        parts.append(unique_violations(name, df, [schema.fields[0].name]))
        for table, cols in SOURCE_EXTRA_UNIQUE_KEYS:
            if table == name:
                parts.append(unique_violations(name, df, list(cols)))
    for table, col, target, target_col in SOURCE_FOREIGN_KEYS:
        parts.append(foreign_key_violations(table, src.get(table), col, src.get(target), target_col))
    return union_all(spark, parts)


def source_length_violations(src: SourceTables) -> DataFrame:
    """Values longer than their column's declared length, spaces at the end aside, per text column; one scan a table."""
    parts = []
    for name in SOURCE_TABLES:
        columns = [f.name for f in SOURCE_SCHEMAS[name].fields if isinstance(f.dataType, StringType)]
        too_long = [F.count_if(F.length(F.rtrim(c)) > SOURCE_TEXT_LENGTHS[c]).alias(c) for c in columns]
        rows = [
            F.struct(F.lit(c).alias("column_name"), F.lit(SOURCE_TEXT_LENGTHS[c]).alias("max_length"), F.col(c).alias("violations"))
            for c in columns
        ]
        parts.append(src.get(name).agg(*too_long).select(F.lit(name).alias("table_name"), F.inline(F.array(*rows))))
    return reduce(lambda a, b: a.unionByName(b), parts)


def reconcile_claim_totals(claims: DataFrame, claim_lines: DataFrame) -> DataFrame:
    """Claims whose header and lines disagree in line count or an amount, as header minus lines.

    A claim without lines, or lines without a header, count as 0 on the missing side.
    """
    amounts = {
        "billed": ("total_billed", "billed_amount"),
        "allowed": ("total_allowed", "allowed_amount"),
        "paid": ("total_paid", "paid_amount"),
        "member": ("member_liability", "member_amount"),
    }
    sums = [F.sum(line).alias(f"line_{name}") for name, (_, line) in amounts.items()]
    lines = claim_lines.groupBy("claim_id").agg(F.count(F.lit(1)).alias("lines"), *sums)
    headers = claims.select("claim_id", "line_count", *(header for header, _ in amounts.values()))
    less = lambda a, b: F.coalesce(a, F.lit(0)) - F.coalesce(b, F.lit(0))
    compared = headers.join(lines, "claim_id", "full").select(
        "claim_id",
        less("line_count", "lines").cast("bigint").alias("line_count_diff"),
        *(less(header, f"line_{name}").cast(DecimalType(22, 2)).alias(f"{name}_diff") for name, (header, _) in amounts.items()),
    )
    return compared.where(reduce(lambda a, b: a | b, [F.col(c) != 0 for c in compared.columns[1:]]))


# --- repeated billing in the extract ------------------------------------------------------

# What a submission consists of: who, by whom, when, and the amount billed. Allowed
# and paid amounts are adjudication results and may differ between copies.
RESUBMISSION_KEY = ["member_id", "provider_id", "service_date", "total_billed"]


def resubmitted_claims(claims: DataFrame) -> DataFrame:
    """Groups of two or more claims with the same member, provider, service date and
    billed amount: resubmissions under a new id. One row per group with its size,
    the earliest claim (by processed date, then id), the processing span, the number
    of copies denied and the total paid across copies. Aggregated per group, so a
    large group never becomes a list in one row."""
    first = F.struct("processed_date", "claim_id")
    return (
        claims.groupBy(*RESUBMISSION_KEY)
        .agg(
            F.count(F.lit(1)).cast(LongType()).alias("claim_count"),
            F.min(first).alias("_first"),
            F.max("processed_date").alias("last_processed"),
            F.count_if(F.col("claim_status") == "Denied").cast(LongType()).alias("denied_copies"),
            F.sum("total_paid").cast(DecimalType(22, 2)).alias("paid_across_copies"),
        )
        .where(F.col("claim_count") > 1)
        .select(
            *RESUBMISSION_KEY,
            "claim_count",
            F.col("_first.claim_id").alias("first_claim_id"),
            F.col("_first.processed_date").alias("first_processed"),
            "last_processed",
            "denied_copies",
            "paid_across_copies",
        )
    )


LINE_REPEAT_COLUMNS = ["procedure_code", "diagnosis_code", "place_of_service", "units", "billed_amount", "allowed_amount", "paid_amount"]


def repeated_claim_lines(claim_lines: DataFrame) -> DataFrame:
    """Lines that repeat the line numbered just before them on the same claim (same
    codes, place, units and amounts, NULLs equal): likely double billing. An
    equi-join on (claim id, line number - 1), so no claim's lines meet in one task."""
    previous = claim_lines.select(
        F.col("claim_id").alias("_cid"),
        (F.col("line_number") + 1).alias("_next"),
        F.col("claim_line_id").alias("previous_line_id"),
        *[F.col(c).alias(f"_p_{c}") for c in LINE_REPEAT_COLUMNS],
    )
    same = F.lit(True)
    for c in LINE_REPEAT_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col(f"_p_{c}"))
    joined = claim_lines.join(
        previous, (F.col("claim_id") == F.col("_cid")) & (F.col("line_number") == F.col("_next")), "inner"
    )
    return joined.where(same).select(
        "claim_id", "line_number", "claim_line_id", "previous_line_id", "procedure_code", "billed_amount", "paid_amount"
    )
