"""airstack: an air-quality measurement warehouse built on Spark.

Raw JSON readings are landed per load, gated by a load registry, validated,
deduplicated by a hash of their text and loaded incrementally into a
month-partitioned star schema (date, location and parameter dimensions plus a
measurement fact).  A daily aggregate and a flat BI view are served from it,
and every run leaves an append-only event log.

Packages:
    functions  column-level building blocks (payload parsing, casts, keys)
    operators  DataFrame -> DataFrame operators (registry, normalize, dims, facts, aggregates)
    sources    landing of saved API record files and raw scans
    plans      the Parquet warehouse, the end-to-end pipeline and ready-made jobs
    streaming  a registry-driven Structured Streaming runner
"""

__version__ = "0.1.0"
