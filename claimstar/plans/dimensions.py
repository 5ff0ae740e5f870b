"""Dimension loads: Type 1 code dimensions and Type 2 member and provider dimensions.

Each load takes the current dimension and the source tables and returns the
complete new dimension plus the rows it inserted. Publishing is left to the
warehouse load, which checks constraints first.
"""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from claimstar.functions.columns import OPEN_END, UNKNOWN_START, later_of
from claimstar.operators.constraints import (
    ConstraintViolation,
    not_null_violations,
    require_valid,
    union_all,
    unique_violations,
)
from claimstar.operators.joins import broadcast_if_small
from claimstar.operators.keys import with_unknown_member
from claimstar.operators.scd import latest_per_key, scd1_upsert, scd2_merge
from claimstar.sources.schemas import (
    DIM_DIAGNOSIS,
    DIM_MEMBER,
    DIM_PLAN,
    DIM_PROCEDURE,
    DIM_PROVIDER,
)

DEFAULT_NETWORK_STATUS = "Out-of-Network"

# Unknown rows (key -1) that unresolved references point to.
UNKNOWN_ROWS = {
    "dim_plan": {
        "plan_key": -1, "plan_id": "N/A", "plan_name": "Not Applicable", "plan_type": "N/A",
        "annual_deductible": 0, "oop_max": 0, "is_active": True,
    },
    "dim_diagnosis": {
        "diagnosis_key": -1, "diagnosis_code": "N/A", "diagnosis_desc": "Not Applicable",
        "diagnosis_category": "N/A", "icd_chapter": "N/A", "is_active": True,
    },
    "dim_procedure": {
        "procedure_key": -1, "procedure_code": "N/A", "procedure_desc": "Not Applicable",
        "procedure_category": "N/A", "is_active": True,
    },
    "dim_member": {
        "member_key": -1, "member_id": "N/A", "first_name": "Not Applicable", "last_name": "Not Applicable",
        "plan_id": "N/A", "plan_name": "Not Applicable", "plan_type": "N/A",
        "effective_start": UNKNOWN_START, "effective_end": OPEN_END, "is_current": False,
    },
    "dim_provider": {
        "provider_key": -1, "provider_id": "N/A", "provider_name": "Not Applicable", "provider_type": "N/A",
        "specialty": "N/A", "network_status": "N/A",
        "effective_start": UNKNOWN_START, "effective_end": OPEN_END, "is_current": False,
    },
}

DIM_SCHEMAS = {
    "dim_plan": DIM_PLAN,
    "dim_diagnosis": DIM_DIAGNOSIS,
    "dim_procedure": DIM_PROCEDURE,
    "dim_member": DIM_MEMBER,
    "dim_provider": DIM_PROVIDER,
}


def unknown_only(spark: SparkSession, table: str) -> DataFrame:
    """A dimension holding only its unknown row: the state of a fresh warehouse."""
    schema = DIM_SCHEMAS[table]
    row = {
        k: decimal.Decimal(v) if isinstance(schema[k].dataType, DecimalType) and v is not None else v
        for k, v in UNKNOWN_ROWS[table].items()
    }
    return with_unknown_member(spark.createDataFrame([], schema), row)


# --- Type 1 ---------------------------------------------------------------------------


def _type1(dim: DataFrame, src: DataFrame, natural_key: str, surrogate_key: str, update_cols) -> tuple[DataFrame, DataFrame]:
    new_dim = scd1_upsert(
        dim,
        src,
        natural_key=natural_key,
        surrogate_key=surrogate_key,
        update_cols=update_cols,
        insert_defaults={"is_active": F.lit(True)},
    )
    inserted = new_dim.join(dim.select(natural_key), natural_key, "left_anti")
    return new_dim, inserted


def load_dim_plan(dim: DataFrame, plan_types: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Type 1 on ``plan_id``: name, type, deductible and out-of-pocket maximum."""
    src = plan_types.select("plan_id", "plan_name", "plan_type", "annual_deductible", "oop_max")
    return _type1(dim, src, "plan_id", "plan_key", ["plan_name", "plan_type", "annual_deductible", "oop_max"])


def load_dim_diagnosis(dim: DataFrame, codes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Type 1 on the diagnosis code; the category is the code's first three characters."""
    src = codes.select(
        "diagnosis_code",
        F.col("description").alias("diagnosis_desc"),
        F.substring("diagnosis_code", 1, 3).alias("diagnosis_category"),
        F.col("chapter").alias("icd_chapter"),
    )
    return _type1(
        dim, src, "diagnosis_code", "diagnosis_key", ["diagnosis_desc", "diagnosis_category", "icd_chapter"]
    )


def load_dim_procedure(dim: DataFrame, codes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Type 1 on the procedure code: description and category."""
    src = codes.select(
        "procedure_code",
        F.col("description").alias("procedure_desc"),
        F.col("category").alias("procedure_category"),
    )
    return _type1(dim, src, "procedure_code", "procedure_key", ["procedure_desc", "procedure_category"])


# --- staging for Type 2 ---------------------------------------------------------------


def latest_plan_per_member(history: DataFrame) -> DataFrame:
    """Newest plan-history row per member (end dates ignored, future dates included)."""
    latest = latest_per_key(
        history.select("member_id", "plan_id", "effective_date", "member_plan_id"),
        "member_id",
        ["effective_date", "member_plan_id"],
    )
    return latest.select(
        "member_id", "plan_id", F.col("effective_date").alias("plan_effective_date"), "member_plan_id"
    )


def latest_network_status_per_provider(history: DataFrame) -> DataFrame:
    """Newest network row per provider; ties on the date go to the highest history id."""
    latest = latest_per_key(
        history.select("provider_id", "network_status", "effective_date", "provider_network_id"),
        "provider_id",
        ["effective_date", "provider_network_id"],
    )
    return latest.select("provider_id", "network_status", "effective_date", "provider_network_id")


def stage_members(members: DataFrame, history: DataFrame, plans: DataFrame) -> DataFrame:
    """Each member with its latest plan, the plan's name and type, and its business date."""
    latest = latest_plan_per_member(history)
    # A repeated plan id resolves to one deterministic row, so no member is staged twice.
    plan_attrs = broadcast_if_small(
        plans.groupBy("plan_id")
        .agg(F.max(F.struct("plan_name", "plan_type")).alias("_p"))
        .select("plan_id", "_p.plan_name", "_p.plan_type")
    )
    staged = members.join(latest, "member_id", "left").join(plan_attrs, "plan_id", "left")
    return staged.select(
        "member_id", "first_name", "last_name", "date_of_birth", "gender", "state", "zip_code",
        "plan_id", "plan_name", "plan_type", "enrollment_date",
        later_of("updated_at", "plan_effective_date").alias("source_updated_at"),
        F.col("plan_effective_date").alias("business_effective_date"),
    )


def stage_providers(providers: DataFrame, history: DataFrame) -> DataFrame:
    """Each provider with its latest network status (default out of network) and business date."""
    latest = latest_network_status_per_provider(history)
    staged = providers.join(latest.drop("provider_network_id"), "provider_id", "left")
    return staged.select(
        "provider_id", "provider_name", "provider_type", "specialty",
        F.coalesce(F.col("network_status"), F.lit(DEFAULT_NETWORK_STATUS)).alias("network_status"),
        "state", "zip_code",
        later_of("updated_at", "effective_date").alias("source_updated_at"),
        F.col("effective_date").alias("business_effective_date"),
    )


# --- Type 2 ---------------------------------------------------------------------------


def _check_type2(dim: DataFrame, table: str, natural_key: str) -> None:
    """Not-null columns, unique surrogate keys and one current row per natural key,
    counted in one job."""
    surrogate = DIM_SCHEMAS[table].fields[0].name
    parts = [
        not_null_violations(table, dim, [f.name for f in DIM_SCHEMAS[table].fields if not f.nullable]),
        unique_violations(table, dim, [surrogate]),
        unique_violations(f"{table} (current rows)", dim.where(F.col("is_current")), [natural_key]),
    ]
    bad = union_all(dim.sparkSession, parts).where(F.col("violations") > 0).collect()
    if bad:
        raise ConstraintViolation(
            "; ".join(f"{r['table_name']}: {r['rule']}({r['columns']}) x{r['violations']}" for r in bad),
            [(r["rule"], r["columns"], int(r["violations"])) for r in bad],
        )


def load_dim_member(dim: DataFrame, staged: DataFrame, as_of: dt.date) -> tuple[DataFrame, DataFrame]:
    """Type 2 on ``plan_id``, ``state`` and ``zip_code``.

    A new version starts on the plan's effective date, else the enrollment date,
    else ``as_of``; a closed version ends the day before the new business date.
    """

    def new_row(rows: DataFrame) -> DataFrame:
        return rows.select(
            "member_id", "first_name", "last_name", "date_of_birth", "gender", "state", "zip_code",
            "plan_id", "plan_name", "plan_type", "enrollment_date",
            F.coalesce("business_effective_date", "enrollment_date", F.lit(as_of)).alias("effective_start"),
            "source_updated_at",
        )

    new_dim, inserted = scd2_merge(
        dim,
        staged,
        natural_key="member_id",
        surrogate_key="member_key",
        tracked=["plan_id", "state", "zip_code"],
        business_date="business_effective_date",
        new_row=new_row,
    )
    return new_dim, inserted


def load_dim_provider(dim: DataFrame, staged: DataFrame, as_of: dt.date) -> tuple[DataFrame, DataFrame]:
    """Type 2 on ``network_status`` and ``specialty``; a new version starts on the network
    date, else ``as_of``. Closing a version with no network date leaves a NULL end, which
    fails the not-null check."""

    def new_row(rows: DataFrame) -> DataFrame:
        return rows.select(
            "provider_id", "provider_name", "provider_type", "specialty", "network_status", "state", "zip_code",
            F.coalesce("business_effective_date", F.lit(as_of)).alias("effective_start"),
            "source_updated_at",
        )

    return scd2_merge(
        dim,
        staged,
        natural_key="provider_id",
        surrogate_key="provider_key",
        tracked=["network_status", "specialty"],
        business_date="business_effective_date",
        new_row=new_row,
    )


def check_dimension(dim: DataFrame, table: str) -> None:
    """Constraint check run before a dimension is published."""
    if table in ("dim_member", "dim_provider"):
        _check_type2(dim, table, "member_id" if table == "dim_member" else "provider_id")
        return
    key = {"dim_plan": "plan_key", "dim_diagnosis": "diagnosis_key", "dim_procedure": "procedure_key"}[table]
    code = {"dim_plan": "plan_id", "dim_diagnosis": "diagnosis_code", "dim_procedure": "procedure_code"}[table]
    require_valid(
        table,
        dim,
        not_null=[f.name for f in DIM_SCHEMAS[table].fields if not f.nullable],
        unique=[[key], [code]],
    )


__all__ = [
    "DEFAULT_NETWORK_STATUS",
    "UNKNOWN_ROWS",
    "check_dimension",
    "latest_network_status_per_provider",
    "latest_plan_per_member",
    "load_dim_diagnosis",
    "load_dim_member",
    "load_dim_plan",
    "load_dim_procedure",
    "load_dim_provider",
    "stage_members",
    "stage_providers",
    "unknown_only",
]

