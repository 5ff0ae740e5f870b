"""Declared schemas of the source extract and of the warehouse tables.

Every read uses one of these schemas; nothing is inferred. Money stays
``decimal(12,2)`` end to end, timestamps carry no zone (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(12, 2)


def _schema(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(name, dtype, nullable) for name, dtype, nullable in fields])


# --- source extract -----------------------------------------------------------------

PLAN_TYPES = _schema(
    ("plan_id", StringType(), False),
    ("plan_name", StringType(), False),
    ("plan_type", StringType(), False),
    ("annual_deductible", DecimalType(10, 2), True),
    ("oop_max", DecimalType(10, 2), True),
    ("created_at", TimestampNTZType(), True),
)

MEMBERS = _schema(
    ("member_id", StringType(), False),
    ("first_name", StringType(), True),
    ("last_name", StringType(), True),
    ("date_of_birth", DateType(), True),
    ("gender", StringType(), True),
    ("state", StringType(), True),
    ("zip_code", StringType(), True),
    ("enrollment_date", DateType(), False),
    ("updated_at", TimestampNTZType(), True),
)

MEMBER_PLAN_HISTORY = _schema(
    ("member_plan_id", LongType(), False),
    ("member_id", StringType(), False),
    ("plan_id", StringType(), False),
    ("effective_date", DateType(), False),
    ("end_date", DateType(), True),
    ("updated_at", TimestampNTZType(), True),
)

PROVIDERS = _schema(
    ("provider_id", StringType(), False),
    ("provider_name", StringType(), False),
    ("provider_type", StringType(), True),
    ("specialty", StringType(), True),
    ("state", StringType(), True),
    ("zip_code", StringType(), True),
    ("updated_at", TimestampNTZType(), True),
)

PROVIDER_NETWORK_HISTORY = _schema(
    ("provider_network_id", LongType(), False),
    ("provider_id", StringType(), False),
    ("network_status", StringType(), False),
    ("effective_date", DateType(), False),
    ("end_date", DateType(), True),
    ("updated_at", TimestampNTZType(), True),
)

DIAGNOSIS_CODES = _schema(
    ("diagnosis_code", StringType(), False),
    ("description", StringType(), False),
    ("chapter", StringType(), True),
)

PROCEDURE_CODES = _schema(
    ("procedure_code", StringType(), False),
    ("description", StringType(), False),
    ("category", StringType(), True),
)

CLAIMS = _schema(
    ("claim_id", StringType(), False),
    ("member_id", StringType(), False),
    ("provider_id", StringType(), False),
    ("service_date", DateType(), False),
    ("processed_date", DateType(), False),
    ("claim_type", StringType(), True),
    ("claim_status", StringType(), False),
    ("denial_reason", StringType(), True),
    ("total_billed", MONEY, False),
    ("total_allowed", MONEY, False),
    ("total_paid", MONEY, False),
    ("member_liability", MONEY, False),
    ("line_count", ShortType(), False),
    ("updated_at", TimestampNTZType(), True),
)

CLAIM_LINES = _schema(
    ("claim_line_id", LongType(), False),
    ("claim_id", StringType(), False),
    ("line_number", ShortType(), False),
    ("service_date", DateType(), False),
    ("procedure_code", StringType(), True),
    ("diagnosis_code", StringType(), True),
    ("place_of_service", StringType(), True),
    ("units", DecimalType(8, 2), True),
    ("billed_amount", MONEY, False),
    ("allowed_amount", MONEY, False),
    ("paid_amount", MONEY, False),
    ("member_amount", MONEY, True),
)

SOURCE_SCHEMAS: dict[str, StructType] = {
    "plan_types": PLAN_TYPES,
    "members": MEMBERS,
    "member_plan_history": MEMBER_PLAN_HISTORY,
    "providers": PROVIDERS,
    "provider_network_history": PROVIDER_NETWORK_HISTORY,
    "diagnosis_codes": DIAGNOSIS_CODES,
    "procedure_codes": PROCEDURE_CODES,
    "claims": CLAIMS,
    "claim_lines": CLAIM_LINES,
}

# Declared length of the source system's text columns, the same in every table.
SOURCE_TEXT_LENGTHS = {
    "claim_id": 30,
    "member_id": 20, "provider_id": 20, "plan_id": 20, "plan_type": 20,
    "network_status": 20, "claim_type": 20, "claim_status": 20,
    "diagnosis_code": 10, "procedure_code": 10, "place_of_service": 10, "zip_code": 10,
    "state": 2,
    "gender": 1,
    "provider_type": 50,
    "plan_name": 100, "first_name": 100, "last_name": 100, "specialty": 100, "category": 100, "denial_reason": 100,
    "provider_name": 200, "chapter": 200,
    "description": 500,
}

# Declared foreign keys of the source system: (table, column, target table, target column).
SOURCE_FOREIGN_KEYS = [
    ("member_plan_history", "member_id", "members", "member_id"),
    ("member_plan_history", "plan_id", "plan_types", "plan_id"),
    ("provider_network_history", "provider_id", "providers", "provider_id"),
    ("claims", "member_id", "members", "member_id"),
    ("claims", "provider_id", "providers", "provider_id"),
    ("claim_lines", "claim_id", "claims", "claim_id"),
    ("claim_lines", "procedure_code", "procedure_codes", "procedure_code"),
    ("claim_lines", "diagnosis_code", "diagnosis_codes", "diagnosis_code"),
]

# Declared unique keys beyond each table's first column.
SOURCE_EXTRA_UNIQUE_KEYS = [
    ("member_plan_history", ("member_id", "effective_date")),
    ("claim_lines", ("claim_id", "line_number")),
]

# --- warehouse ----------------------------------------------------------------------

DIM_DATE = _schema(
    ("date_key", IntegerType(), False),
    ("full_date", DateType(), False),
    ("day_of_week", ShortType(), False),
    ("day_name", StringType(), False),
    ("day_of_month", ShortType(), False),
    ("day_of_year", ShortType(), False),
    ("week_of_year", ShortType(), False),
    ("month_number", ShortType(), False),
    ("month_name", StringType(), False),
    ("month_short", StringType(), False),
    ("quarter_number", ShortType(), False),
    ("quarter_name", StringType(), False),
    ("year_number", IntegerType(), False),
    ("year_month", StringType(), False),
    ("is_weekend", BooleanType(), False),
    ("is_us_holiday", BooleanType(), False),
    ("holiday_name", StringType(), True),
)

DIM_PLAN = _schema(
    ("plan_key", IntegerType(), False),
    ("plan_id", StringType(), False),
    ("plan_name", StringType(), False),
    ("plan_type", StringType(), False),
    ("annual_deductible", DecimalType(10, 2), True),
    ("oop_max", DecimalType(10, 2), True),
    ("is_active", BooleanType(), False),
)

DIM_DIAGNOSIS = _schema(
    ("diagnosis_key", IntegerType(), False),
    ("diagnosis_code", StringType(), False),
    ("diagnosis_desc", StringType(), False),
    ("diagnosis_category", StringType(), True),
    ("icd_chapter", StringType(), True),
    ("is_active", BooleanType(), False),
)

DIM_PROCEDURE = _schema(
    ("procedure_key", IntegerType(), False),
    ("procedure_code", StringType(), False),
    ("procedure_desc", StringType(), False),
    ("procedure_category", StringType(), True),
    ("is_active", BooleanType(), False),
)

DIM_MEMBER = _schema(
    ("member_key", LongType(), False),
    ("member_id", StringType(), False),
    ("first_name", StringType(), True),
    ("last_name", StringType(), True),
    ("date_of_birth", DateType(), True),
    ("gender", StringType(), True),
    ("state", StringType(), True),
    ("zip_code", StringType(), True),
    ("plan_id", StringType(), True),
    ("plan_name", StringType(), True),
    ("plan_type", StringType(), True),
    ("enrollment_date", DateType(), True),
    ("effective_start", DateType(), False),
    ("effective_end", DateType(), False),
    ("is_current", BooleanType(), False),
    ("source_updated_at", TimestampNTZType(), True),
)

DIM_PROVIDER = _schema(
    ("provider_key", LongType(), False),
    ("provider_id", StringType(), False),
    ("provider_name", StringType(), False),
    ("provider_type", StringType(), True),
    ("specialty", StringType(), True),
    ("network_status", StringType(), True),
    ("state", StringType(), True),
    ("zip_code", StringType(), True),
    ("effective_start", DateType(), False),
    ("effective_end", DateType(), False),
    ("is_current", BooleanType(), False),
    ("source_updated_at", TimestampNTZType(), True),
)

FACT_CLAIM = _schema(
    ("claim_key", LongType(), False),
    ("claim_id", StringType(), False),
    ("date_key", IntegerType(), False),
    ("member_key", LongType(), False),
    ("provider_key", LongType(), False),
    ("service_date", DateType(), False),
    ("processed_date", DateType(), False),
    ("claim_type", StringType(), True),
    ("claim_status", StringType(), False),
    ("denial_reason", StringType(), True),
    ("total_billed", MONEY, False),
    ("total_allowed", MONEY, False),
    ("total_paid", MONEY, False),
    ("member_liability", MONEY, False),
    ("line_count", ShortType(), False),
    ("etl_loaded_at", TimestampNTZType(), False),
)

FACT_CLAIM_LINE = _schema(
    ("claim_line_key", LongType(), False),
    ("claim_key", LongType(), False),
    ("claim_id", StringType(), False),
    ("claim_line_number", ShortType(), False),
    ("date_key", IntegerType(), False),
    ("procedure_key", IntegerType(), False),
    ("diagnosis_key", IntegerType(), False),
    ("service_date", DateType(), False),
    ("place_of_service", StringType(), True),
    ("units", DecimalType(8, 2), False),
    ("billed_amount", MONEY, False),
    ("allowed_amount", MONEY, False),
    ("paid_amount", MONEY, False),
    ("member_amount", MONEY, False),
    ("etl_loaded_at", TimestampNTZType(), False),
)

DLQ_CLAIM_LOAD = _schema(
    ("dlq_id", LongType(), False),
    ("claim_id", StringType(), True),
    ("error_type", StringType(), True),
    ("error_detail", StringType(), True),
    ("source_payload", StringType(), True),
    ("created_at", TimestampNTZType(), True),
)

MONTHLY_SUMMARY = _schema(
    ("year_month", StringType(), False),
    ("claim_count", LongType(), False),
    ("paid_amount", DecimalType(22, 2), True),
    ("rolling_3mo_claims", LongType(), True),
    ("rolling_3mo_paid", DecimalType(22, 2), True),
)

# State kept by the streaming loads: lines waiting for their header, and claim
# totals per service day from which the monthly summary is recomputed.
PENDING_CLAIM_LINES = CLAIM_LINES

DAILY_CLAIM_TOTALS = _schema(
    ("service_date", DateType(), False),
    ("claim_count", LongType(), False),
    ("paid_amount", DecimalType(22, 2), True),
)

# What became of rejected claims when they were looked up again.
RETRIED_CLAIMS = _schema(
    ("claim_id", StringType(), False),
    ("first_error", StringType(), False),
    ("retry_error", StringType(), True),
    ("member_key", LongType(), True),
    ("member_start", DateType(), True),
    ("provider_key", LongType(), True),
    ("provider_start", DateType(), True),
)

# How the last refresh of changed claims moved each month's figures.
CLAIM_CHANGES = _schema(
    ("service_month", StringType(), False),
    ("new_claims", LongType(), False),
    ("changed_claims", LongType(), False),
    ("unchanged_claims", LongType(), False),
    ("paid_before", DecimalType(22, 2), False),
    ("paid_after", DecimalType(22, 2), False),
)

# One mergeable summary of the members seen per day and specialty.
SEEN_MEMBERS = _schema(
    ("service_date", DateType(), False),
    ("specialty", StringType(), True),
    ("members", BinaryType(), False),
)

WAREHOUSE_SCHEMAS: dict[str, StructType] = {
    "dim_date": DIM_DATE,
    "dim_plan": DIM_PLAN,
    "dim_diagnosis": DIM_DIAGNOSIS,
    "dim_procedure": DIM_PROCEDURE,
    "dim_member": DIM_MEMBER,
    "dim_provider": DIM_PROVIDER,
    "fact_claim": FACT_CLAIM,
    "fact_claim_line": FACT_CLAIM_LINE,
    "dlq_claim_load": DLQ_CLAIM_LOAD,
    "mv_monthly_claims_summary": MONTHLY_SUMMARY,
    "pending_claim_lines": PENDING_CLAIM_LINES,
    "daily_claim_totals": DAILY_CLAIM_TOTALS,
    "recovered_claims": RETRIED_CLAIMS,
    "waiting_claims": RETRIED_CLAIMS,
    "claim_changes": CLAIM_CHANGES,
    "seen_members": SEEN_MEMBERS,
}

# Fact tables are stored partitioned by service year so that year filters prune files.
PARTITIONED_BY_SERVICE_YEAR = {"fact_claim", "fact_claim_line"}


def nullable(schema: StructType) -> StructType:
    """The same schema with every field nullable, for reading files written by other tools."""
    return StructType([StructField(f.name, f.dataType, True) for f in schema.fields])
