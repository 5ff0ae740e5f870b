"""Typed reads of the nine source tables of the claims extract.

A source directory holds one Parquet file (or directory) per table, named
``<table>.parquet``. Every read applies the declared schema, so column pruning
and predicate pushdown reach the Parquet scan and nothing is inferred.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstar.sources.schemas import SOURCE_SCHEMAS, nullable

SOURCE_TABLES = tuple(SOURCE_SCHEMAS)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan one source table with its declared column types.

    Files written by other systems mark every column nullable, so the scan
    schema is the nullable form of the declared one; the declared not-null
    columns are checked by :mod:`claimstar.operators.constraints`.
    """
    schema = SOURCE_SCHEMAS[name]
    return spark.read.schema(nullable(schema)).parquet(table_path(source_dir, name))


@dataclass(frozen=True)
class SourceTables:
    """The nine source tables as DataFrames (lazily scanned)."""

    plan_types: DataFrame
    members: DataFrame
    member_plan_history: DataFrame
    providers: DataFrame
    provider_network_history: DataFrame
    diagnosis_codes: DataFrame
    procedure_codes: DataFrame
    claims: DataFrame
    claim_lines: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> "SourceTables":
        return cls(**{name: read_table(spark, source_dir, name) for name in SOURCE_TABLES})

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    def as_seen_at(self, day: dt.date, *, members_by_enrollment: bool = True) -> "SourceTables":
        """The extract as it stood at the end of ``day``.

        Plans, codes and providers are all visible; members enrolled by ``day``,
        history rows effective by ``day``, claims processed by ``day`` and those
        claims' lines. Used to replay loads at earlier dates.
        """
        d = F.lit(day)
        claims = self.claims.where(F.col("processed_date") <= d)
        lines = self.claim_lines.join(claims.select("claim_id"), "claim_id", "left_semi")
        members = self.members.where(F.col("enrollment_date") <= d) if members_by_enrollment else self.members
        return replace(
            self,
            members=members,
            member_plan_history=self.member_plan_history.where(F.col("effective_date") <= d),
            provider_network_history=self.provider_network_history.where(F.col("effective_date") <= d),
            claims=claims,
            claim_lines=lines,
        )
