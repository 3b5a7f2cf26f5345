"""Jobs compared with reference SQL run by DuckDB over the same input tables."""

import datetime as dt
import math

import duckdb
import pytest

from airstack.plans import jobs
from airstack.plans import reference_sql as sql

CASES = [
    (jobs.extract_payload_fields_job, sql.PAYLOAD_FIELDS_SQL),
    (jobs.filter_required_fields_job, sql.REQUIRED_FIELDS_SQL),
    (jobs.cast_measurements_job, sql.CAST_MEASUREMENTS_SQL),
    (jobs.measurement_dedup_key_job, sql.DEDUP_KEY_SQL),
    (jobs.dedup_within_batch_job, sql.DEDUP_WITHIN_BATCH_SQL),
    (jobs.reject_invalid_rows_job, sql.REJECTED_ROWS_SQL),
    (jobs.gate_ok_loads_job, sql.GATE_OK_LOADS_SQL),
    (jobs.current_load_status_job, sql.CURRENT_LOAD_STATUS_SQL),
    (jobs.normalize_all_ok_loads_job, sql.CLEAN_ROWS_SQL),
    (jobs.load_reconciliation_job, sql.LOAD_RECONCILIATION_SQL),
    (jobs.pending_loads_job, sql.PENDING_LOADS_SQL),
    (jobs.late_landed_rows_job, sql.LATE_LANDED_ROWS_SQL),
    (jobs.daily_agg_job, sql.DAILY_AGG_SQL),
    (jobs.refresh_daily_agg_full_job, sql.DAILY_AGG_SQL),
    (jobs.months_touched_per_load_job, sql.MONTHS_PER_LOAD_SQL),
    (jobs.touched_months_job, sql.TOUCHED_MONTHS_SQL),
    (jobs.unplaced_readings_job, sql.UNPLACED_READINGS_SQL),
    (jobs.clean_date_bounds_job, sql.CLEAN_DATE_BOUNDS_SQL),
    (jobs.late_measurements_job, sql.LATE_MEASUREMENTS_SQL),
    (jobs.facts_per_load_job, sql.FACTS_PER_LOAD_SQL),
    (jobs.write_monthly_partitions_job, sql.MONTHLY_FACT_ROWS_SQL),
    (jobs.build_dim_date_job, sql.DIM_DATE_SQL),
    (jobs.moved_stations_job, sql.MOVED_STATIONS_SQL),
    (jobs.duplicate_payload_job, sql.DUPLICATE_PAYLOADS_SQL),
    (jobs.run_log_fold_job, sql.RUN_LOG_SQL),
    (jobs.task_log_fold_job, sql.TASK_LOG_SQL),
    (jobs.refused_saved_lines_job, sql.REFUSED_LINES_SQL),
    (jobs.station_month_coverage_job, sql.STATION_MONTH_COVERAGE_SQL),
    (jobs.load_quality_job, sql.LOAD_QUALITY_SQL),
    (jobs.suspect_values_job, sql.SUSPECT_VALUES_SQL),
    (jobs.scan_one_load_job, sql.SCAN_ONE_LOAD_SQL),
    (jobs.normalize_one_load_job, sql.NORMALIZE_ONE_LOAD_SQL),
    (jobs.etl_end_to_end_quarantine_job, sql.QUARANTINE_RUN_SQL),
    (jobs.load_star_full_job, sql.STAR_COUNTS_SQL),
    (jobs.insert_if_absent_job, sql.WAITING_LOADS_INSERT_SQL),
    (jobs.sequential_load_replay_job, sql.SEQUENTIAL_REPLAY_SQL),
    (jobs.catch_up_late_loads_job, sql.CATCH_UP_SQL),
    (jobs.register_unregistered_loads_job, sql.UNREGISTERED_LOADS_SQL),
    (jobs.landing_file_summary_job, sql.LANDING_SUMMARY_SQL),
    (jobs.station_time_series_job, sql.STATION_SERIES_SQL),
    (jobs.daily_agg_range_job, sql.DASHBOARD_RANGE_SQL),
    (jobs.parameter_unit_conflicts_job, sql.UNIT_CONFLICTS_SQL),
    (jobs.etl_end_to_end_one_load_job, sql.ONE_LOAD_RUN_SQL),
    (jobs.load_star_one_load_job, sql.ONE_LOAD_STAR_SQL),
    (jobs.etl_resume_after_crash_job, sql.FACTS_BY_NAME_SQL),
    (jobs.rolling_day_mean_job, sql.ROLLING_DAY_MEAN_SQL),
    (jobs.latest_readings_job, sql.LATEST_READINGS_SQL),
    (jobs.payload_key_profile_job, sql.PAYLOAD_KEY_PROFILE_SQL),
    (jobs.raw_partition_layout_job, sql.RAW_LAYOUT_SQL),
    (jobs.withdraw_load_job, sql.WITHDRAWN_LOAD_SQL),
    (jobs.archive_old_months_job, sql.ARCHIVED_MONTHS_SQL),
    (jobs.nearby_locations_job, sql.NEARBY_LOCATIONS_SQL),
    (jobs.stuck_sensors_job, sql.STUCK_SENSORS_SQL),
]


def _value(v) -> str:
    """One text per value; integral floats as integers, NULL and NaN apart."""
    if isinstance(v, (list, tuple)):
        return "[" + ", ".join(map(_value, v)) + "]"
    if v is None:
        return "NULL"
    if isinstance(v, float) and math.isfinite(v):
        # Moved off the middle between two roundings, where the order of a sum would decide.
        r = round(v * (1 + 1e-11), 6)
        return str(int(r)) if r.is_integer() else repr(r)
    if isinstance(v, dt.datetime) and v.tzinfo:
        return str(v.astimezone(dt.timezone.utc).replace(tzinfo=None))
    return str(v)


def _rows(rows) -> list[list[str]]:
    return sorted([_value(v) for v in row] for row in rows)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def scale(request, data_dir):
    path = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in ("measurements_raw", "load_registry", "saved_records", "run_events"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{path}/{t}.parquet'")
    return path, con


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, scale, job, query):
    path, con = scale
    got = job(spark, path).toArrow()
    want = con.sql(query)
    assert want.columns == got.column_names
    assert _rows(row.values() for row in got.to_pylist()) == _rows(want.fetchall())
