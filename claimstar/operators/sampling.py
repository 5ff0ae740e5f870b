"""Exact-size sampling without replacement, reproducible for a seed.

Every row gets a 64-bit hash of the seed and its contents; the sample is the
``n`` rows with the smallest hashes. For a fixed seed that is a uniformly
random subset whatever the partitioning, and another seed reorders all rows.
Hashes are spread evenly, so the sample lies almost surely below a threshold
that few more than ``n`` rows pass. Only those are numbered in hash order, across
range partitions, so no single task ever holds the sample.
"""

from __future__ import annotations

from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimstar.operators.keys import assign_keys


def hash_threshold(n: int, total: int) -> int:
    """A signed 64-bit value that ``n`` of ``total`` evenly spread hashes stay below, with a wide margin."""
    share = min(1.0, (n + 8 * sqrt(n) + 16) / max(total, 1))
    return min(int(share * 2**64) - 2**63, 2**63 - 1)


def sample_exact(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly ``min(n, rows)`` rows of ``df``, unchanged, drawn without replacement."""
    cols = df.columns
    hashed = df.withColumn("_sh", F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]))
    total = df.count()
    candidates = hashed.where(F.col("_sh") <= F.lit(hash_threshold(n, total)))
    if candidates.count() < min(n, total):  # many repeated rows share a hash above the threshold
        candidates = hashed
    numbered = assign_keys(candidates, "_so", ["_sh", *cols], 0)
    return numbered.where(F.col("_so") <= n).select(*cols)
