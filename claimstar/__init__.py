"""claimstar: a health-insurance claims warehouse built on Spark DataFrames.

Subpackages: ``sources`` (schemas, typed reads, the warehouse store),
``functions`` (column expressions), ``operators`` (generic relational
operators), ``plans`` (loads, analytics, quality checks, synthetic data) and
``streaming`` (continuous loads). ``claimstar.jobs`` has one runnable job per
query, each taking a Spark session and a source directory.
"""
