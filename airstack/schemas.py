"""Explicit schemas of every table the warehouse reads or writes.

Nothing is inferred: raw inputs and stored tables are always read with these
schemas, so an empty or missing table still has a stable shape.
"""

from pyspark.sql.types import (ArrayType, BooleanType, DateType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType, TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D, TS, DT = StringType(), LongType(), IntegerType(), DoubleType(), TimestampType(), DateType()

# stg: landed payloads and the load registry
MEASUREMENTS_RAW = _schema(("raw_id", L), ("load_id", S), ("src", S), ("payload", S), ("loaded_at", TS))
LOAD_REGISTRY = _schema(("load_id", S), ("src", S), ("src_ref", S), ("status", S), ("started_at", TS),
                        ("finished_at", TS), ("rows_ingested", L), ("checksum", S), ("recorded_at", TS))
SAVED_RECORDS = _schema(("file_path", S), ("line_no", L), ("src", S), ("received_at", TS), ("line", S))

# proc: one typed row per reading
MEASUREMENTS_CLEAN = _schema(("dedup_key", S), ("src", S), ("external_id", S), ("measured_at_utc", TS),
                             ("location_name", S), ("latitude", D), ("longitude", D),
                             ("parameter_code", S), ("unit", S), ("value_num", D), ("load_id", S),
                             ("raw_id", L), ("loaded_at", TS), ("inserted_at", TS), ("month_id", I))

# dm: star schema
DIM_DATE = _schema(("date_id", DT), ("year", I), ("quarter", I), ("month", I), ("day", I), ("dow", I),
                   ("iso_week", I))
DIM_LOCATION = _schema(("location_sk", L), ("src", S), ("location_name", S), ("latitude", D),
                       ("longitude", D))
DIM_PARAMETER = _schema(("parameter_sk", I), ("parameter_code", S), ("unit_default", S))
FACT_MEASUREMENT = _schema(("fact_dedup_key", S), ("date_id", DT), ("location_sk", L), ("parameter_sk", I),
                           ("measured_at_utc", TS), ("value_num", D), ("load_id", S), ("month_id", I))

# svc: aggregate, run events and error log
DAILY_AGG = _schema(("date_id", DT), ("location_name", S), ("parameter_code", S), ("value_avg", D),
                    ("value_min", D), ("value_max", D), ("samples", L), ("month_id", I))
# the version of a month's facts that the stored aggregate covers
REFRESHED_MONTHS = _schema(("month_id", I), ("facts_version", S), ("refreshed_at", TS))
RUN_EVENTS = _schema(("run_id", S), ("pipeline_name", S), ("task_name", S), ("event_at", TS), ("status", S),
                     ("rows_in", L), ("rows_out", L), ("msg", S))
ERROR_LOG = _schema(("error_id", L), ("run_id", S), ("task_name", S), ("occurred_at", TS), ("phase", S),
                    ("context", S), ("message", S), ("detail", S), ("raw_id", L))
REFUSED_LINES = _schema(("file_path", S), ("line_no", L), ("src", S), ("line", S), ("reason", S),
                        ("recorded_at", TS))
# the largest id that a landing gave to its rows
LANDED_IDS = _schema(("last_raw_id", L), ("noted_at", TS))
# late rows of a load that a catch-up run has read
CAUGHT_UP_LOADS = _schema(("load_id", S), ("late_rows", L), ("last_loaded_at", TS))

__all__ = ["MEASUREMENTS_RAW", "LOAD_REGISTRY", "SAVED_RECORDS", "MEASUREMENTS_CLEAN", "DIM_DATE",
           "DIM_LOCATION", "DIM_PARAMETER", "FACT_MEASUREMENT", "DAILY_AGG", "REFRESHED_MONTHS", "RUN_EVENTS", "ERROR_LOG",
           "REFUSED_LINES", "CAUGHT_UP_LOADS", "LANDED_IDS", "ArrayType", "BooleanType"]
