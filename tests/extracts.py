"""Helpers that build small source extracts for the tests."""

from __future__ import annotations

import datetime as dt

from claimstar.sources.schemas import SOURCE_SCHEMAS
from claimstar.sources.source import table_path


def write_source(spark, folder: str, tables: dict[str, list[tuple]]) -> str:
    """Write the nine source tables (missing ones empty) as Parquet under ``folder``."""
    for name, schema in SOURCE_SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).coalesce(1).write.mode("overwrite").parquet(
            table_path(folder, name)
        )
    return folder


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)
