"""Reference SQL (DuckDB dialect) stating what several jobs return, used to test them.

Each constant reads the input tables as views named ``measurements_raw``,
``load_registry``, ``saved_records`` and ``run_events``.  The shared
``BASE`` common table expressions restate the warehouse rules independently
of the Spark code: the current registry version, the nine payload texts (last
of a repeated key, numbers kept as written), strict casts, reasons, dedup
keys and the clean rows of all ok loads.  Timestamps are returned as UTC
wall-clock values without a zone.
"""

# Pattern of a bare number after one of the nine payload keys; it is quoted so its text is kept.
_BARE_NUMBER = r'("(?:id|uuid|date_utc|location|lat|lon|parameter|unit|value)"\s*:\s*)(-?[0-9][0-9.eE+-]*)'
# Accepted measurement time: full date, T or space, HH:mm, optional :ss and up to 6 fraction digits, optional zone.
_INSTANT = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]((?:[01][0-9]|2[0-3]):[0-5][0-9])"
            r"(?::([0-5][0-9])(\.[0-9]{1,6})?)?(Z|[+-][0-9]{2}:[0-9]{2})?$")
_DECIMAL = r"^\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*$"
_NAN = r"^\s*[+-]?(?i)nan\s*$"
_INFINITY = r"^\s*[+-]?(?i)infinity\s*$"


def _num(col: str) -> str:
    return f"""CASE WHEN {col} IS NULL OR {col} = '' THEN NULL
            WHEN regexp_matches({col}, '{_NAN}') THEN 'NaN'::DOUBLE
            WHEN regexp_matches({col}, '{_INFINITY}') THEN
                 CASE WHEN regexp_matches({col}, '^\\s*-') THEN '-Infinity'::DOUBLE ELSE 'Infinity'::DOUBLE END
            WHEN regexp_matches({col}, '{_DECIMAL}') AND isfinite(TRY_CAST(trim({col}, ' \t\n\r') AS DOUBLE))
                 THEN TRY_CAST(trim({col}, ' \t\n\r') AS DOUBLE)
       END"""


def _instant(col: str) -> str:
    def g(i):
        return f"regexp_extract({col}, '{_INSTANT}', {i})"
    canonical = (f"{g(1)} || 'T' || {g(2)} || ':' || CASE WHEN {g(3)} = '' THEN '00' ELSE {g(3)} END || {g(4)}"
                 f" || CASE WHEN {g(5)} = '' THEN 'Z' ELSE {g(5)} END")
    return (f"CASE WHEN regexp_matches({col}, '{_INSTANT}') THEN "
            f"(TRY_CAST({canonical} AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END")


BASE = f"""
WITH raw AS (
  SELECT raw_id, load_id, src, payload, timezone('UTC', loaded_at) AS loaded_at FROM measurements_raw
),
reg AS (
  SELECT load_id, src, src_ref, status, timezone('UTC', started_at) AS started_at,
         timezone('UTC', finished_at) AS finished_at, rows_ingested, checksum,
         timezone('UTC', recorded_at) AS recorded_at
  FROM load_registry
),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY load_id ORDER BY recorded_at DESC) AS rn FROM reg)
  WHERE rn = 1
),
ok_loads AS (SELECT load_id FROM cur WHERE status = 'ok'),
kv AS (
  SELECT r.raw_id, j.key,
         arg_max_null(CASE WHEN j.type = 'NULL' THEN NULL
                           WHEN j.type = 'VARCHAR' THEN json_extract_string(j.value, '$')
                           ELSE j.value::VARCHAR END, j.id) AS v
  FROM raw r,
       json_each(regexp_replace(r.payload, '{_BARE_NUMBER}', '\\1"\\2"', 'g')) j
  WHERE json_type(r.payload) = 'OBJECT'
    AND j.key IN ('id', 'uuid', 'date_utc', 'location', 'lat', 'lon', 'parameter', 'unit', 'value')
  GROUP BY r.raw_id, j.key
),
fields AS (
  SELECT r.raw_id, any_value(r.load_id) AS load_id, any_value(r.src) AS src, any_value(r.payload) AS payload,
         any_value(r.loaded_at) AS loaded_at,
         coalesce(max(v) FILTER (WHERE key = 'id'), max(v) FILTER (WHERE key = 'uuid')) AS external_id,
         max(v) FILTER (WHERE key = 'date_utc') AS date_utc, max(v) FILTER (WHERE key = 'location') AS location,
         max(v) FILTER (WHERE key = 'lat') AS lat, max(v) FILTER (WHERE key = 'lon') AS lon,
         max(v) FILTER (WHERE key = 'parameter') AS parameter, max(v) FILTER (WHERE key = 'unit') AS unit,
         max(v) FILTER (WHERE key = 'value') AS value
  FROM raw r LEFT JOIN kv ON kv.raw_id = r.raw_id
  GROUP BY r.raw_id
),
keyed AS (
  SELECT *, md5(coalesce(src, '') || '|' || coalesce(external_id, '') || '|' || coalesce(date_utc, '') || '|'
                || coalesce(location, '') || '|' || coalesce(parameter, '') || '|' || coalesce(value, '')) AS dedup_key
  FROM fields
),
typed AS (
  SELECT *, {_instant('date_utc')} AS measured_at_utc, {_num('lat')} AS latitude, {_num('lon')} AS longitude,
         {_num('value')} AS value_num
  FROM keyed WHERE date_utc IS NOT NULL AND parameter IS NOT NULL
),
reasoned AS (
  SELECT *, CASE WHEN measured_at_utc IS NULL THEN 'bad_date_utc'
                 WHEN lat IS NOT NULL AND lat <> '' AND latitude IS NULL THEN 'bad_lat'
                 WHEN lon IS NOT NULL AND lon <> '' AND longitude IS NULL THEN 'bad_lon'
                 WHEN value IS NOT NULL AND value <> '' AND value_num IS NULL THEN 'bad_value'
                 WHEN unit IS NULL THEN 'missing_unit' END AS reason
  FROM typed
),
eligible AS (SELECT * FROM reasoned WHERE load_id IN (SELECT load_id FROM ok_loads)),
clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY dedup_key ORDER BY loaded_at, raw_id) AS rn
    FROM eligible WHERE reason IS NULL)
  WHERE rn = 1
)
"""

CURRENT_LOAD_STATUS_SQL = BASE + """
SELECT load_id, src, src_ref, status, started_at, finished_at, rows_ingested, checksum, recorded_at FROM cur
"""

GATE_OK_LOADS_SQL = BASE + """
SELECT raw_id, load_id, src, payload, loaded_at FROM raw WHERE load_id IN (SELECT load_id FROM ok_loads)
"""

PAYLOAD_FIELDS_SQL = BASE + """
SELECT raw_id, external_id, date_utc, location, lat, lon, parameter, unit, value FROM fields
"""

REQUIRED_FIELDS_SQL = BASE + "SELECT raw_id, load_id FROM typed"

CAST_MEASUREMENTS_SQL = BASE + "SELECT raw_id, measured_at_utc, latitude, longitude, value_num FROM typed"

DEDUP_KEY_SQL = BASE + "SELECT raw_id, dedup_key FROM keyed"

DEDUP_WITHIN_BATCH_SQL = BASE + """
SELECT dedup_key, arg_min(raw_id, (loaded_at, raw_id)) AS raw_id, arg_min(load_id, (loaded_at, raw_id)) AS load_id,
       count(*) AS copies
FROM keyed GROUP BY dedup_key
"""

REJECTED_ROWS_SQL = BASE + "SELECT raw_id, load_id, reason FROM eligible WHERE reason IS NOT NULL"

CLEAN_ROWS_SQL = BASE + """
SELECT dedup_key, src, external_id, measured_at_utc, location AS location_name, latitude, longitude,
       parameter AS parameter_code, unit, value_num, load_id, raw_id, loaded_at
FROM clean
"""

LOAD_RECONCILIATION_SQL = BASE + """
SELECT c.load_id, c.src, c.rows_ingested, count(r.raw_id) AS raw_rows, count(r.raw_id) - c.rows_ingested AS difference
FROM cur c LEFT JOIN raw r ON r.load_id = c.load_id
WHERE c.status = 'ok' GROUP BY c.load_id, c.src, c.rows_ingested
"""

PENDING_LOADS_SQL = BASE + """
SELECT r.load_id, any_value(c.status) AS status, count(*) AS raw_rows, min(r.loaded_at) AS first_loaded_at,
       max(r.loaded_at) AS last_loaded_at
FROM raw r LEFT JOIN cur c ON c.load_id = r.load_id
WHERE c.status IS NULL OR c.status <> 'ok' GROUP BY r.load_id
"""

LATE_LANDED_ROWS_SQL = BASE + """
SELECT r.load_id, count(*) AS late_rows, max(r.loaded_at) AS last_loaded_at
FROM raw r JOIN cur c ON c.load_id = r.load_id
WHERE c.status = 'ok' AND c.finished_at IS NOT NULL AND r.loaded_at > c.finished_at GROUP BY r.load_id
"""

DAILY_AGG_SQL = BASE + """
SELECT CAST(measured_at_utc AS DATE) AS date_id, location AS location_name, parameter AS parameter_code,
       avg(value_num) AS value_avg, min(value_num) AS value_min, max(value_num) AS value_max, count(*) AS samples
FROM clean WHERE location IS NOT NULL GROUP BY ALL
"""

MONTHS_PER_LOAD_SQL = BASE + """
SELECT load_id, CAST(strftime(measured_at_utc, '%Y%m') AS INTEGER) AS month_id, count(*) AS rows
FROM clean GROUP BY ALL
"""

TOUCHED_MONTHS_SQL = BASE + """
SELECT DISTINCT CAST(strftime(measured_at_utc, '%Y%m') AS INTEGER) AS month_id FROM clean
"""

UNPLACED_READINGS_SQL = BASE + """
SELECT src, parameter AS parameter_code, count(*) AS rows FROM clean WHERE location IS NULL GROUP BY ALL
"""

CLEAN_DATE_BOUNDS_SQL = BASE + """
SELECT CAST(min(measured_at_utc) AS DATE) AS min_date, CAST(max(measured_at_utc) AS DATE) AS max_date FROM clean
"""

LATE_MEASUREMENTS_SQL = BASE + """
SELECT load_id, count(*) AS late_rows, min(measured_at_utc) AS oldest FROM clean
WHERE epoch_us(loaded_at) - epoch_us(measured_at_utc) > CAST(7 AS BIGINT) * 86400 * 1000000
GROUP BY load_id
"""

FACTS_PER_LOAD_SQL = BASE + """
SELECT load_id, count(*) AS facts, min(measured_at_utc) AS first_measured, max(measured_at_utc) AS last_measured,
       count(DISTINCT strftime(measured_at_utc, '%Y%m')) AS months
FROM clean WHERE location IS NOT NULL GROUP BY load_id
"""

MONTHLY_FACT_ROWS_SQL = BASE + """
SELECT CAST(strftime(measured_at_utc, '%Y%m') AS INTEGER) AS month_id, count(*) AS rows
FROM clean WHERE location IS NOT NULL GROUP BY ALL
"""

DIM_DATE_SQL = BASE + """
SELECT CAST(d AS DATE) AS date_id, year(d) AS year, quarter(d) AS quarter, month(d) AS month, day(d) AS day,
       isodow(d) AS dow, week(d) AS iso_week
FROM (SELECT min(measured_at_utc) AS a, max(measured_at_utc) AS b FROM clean) s,
     generate_series(CAST(s.a AS DATE), CAST(s.b AS DATE), INTERVAL 1 DAY) g(d)
"""

MOVED_STATIONS_SQL = BASE + """
SELECT src, location AS location_name, count(*) AS positions
FROM (SELECT DISTINCT src, location, latitude, longitude FROM clean WHERE location IS NOT NULL)
GROUP BY ALL HAVING count(*) >= 2
"""

DUPLICATE_PAYLOADS_SQL = BASE + """
SELECT dedup_key, count(*) AS copies, count(DISTINCT load_id) AS loads, count(DISTINCT payload) AS spellings,
       arg_min(raw_id, (loaded_at, raw_id)) AS first_raw_id
FROM keyed WHERE json_type(payload) = 'OBJECT' GROUP BY dedup_key HAVING count(*) >= 2
"""

_RUN_FOLD = """
dist AS (
  SELECT DISTINCT run_id, pipeline_name, task_name, timezone('UTC', event_at) AS event_at, status, rows_in, rows_out, msg
  FROM run_events
),
ranked AS (
  SELECT *, CASE status WHEN 'running' THEN 0 WHEN 'ok' THEN 1 WHEN 'partial' THEN 2 WHEN 'failed' THEN 3 ELSE 4 END AS rk
  FROM dist
)"""


def _fold(keys: str, where: str) -> str:
    return f"""
folded AS (
  SELECT {keys}, arg_max(status, (event_at, rk, msg)) AS last_status, arg_max(event_at, (event_at, rk, msg)) AS last_at,
         list(msg ORDER BY event_at, rk, msg) AS msgs
  FROM ranked WHERE {where} GROUP BY {keys}
),
messages AS (
  SELECT {keys}, last_status, last_at,
         list_reduce(list_prepend(NULL::VARCHAR, msgs),
                     lambda acc, m: CASE WHEN m IS NULL THEN acc WHEN acc IS NULL OR acc = '' THEN m
                                      ELSE acc || ' | ' || m END) AS msg
  FROM folded
)"""


RUN_LOG_SQL = "WITH " + _RUN_FOLD.strip() + "," + _fold("run_id", "task_name IS NULL") + """
SELECT t.run_id, t.pipeline_name, t.started_at,
       CASE WHEN coalesce(m.last_status, 'running') <> 'running' THEN m.last_at END AS finished_at,
       coalesce(m.last_status, 'running') AS status, t.rows_in, t.rows_out, m.msg
FROM (SELECT run_id, min(pipeline_name) AS pipeline_name, min(event_at) AS started_at, CAST(sum(rows_in) AS BIGINT) AS rows_in,
             CAST(sum(rows_out) AS BIGINT) AS rows_out FROM dist GROUP BY run_id) t
LEFT JOIN messages m ON m.run_id = t.run_id
"""

TASK_LOG_SQL = "WITH " + _RUN_FOLD.strip() + "," + _fold("run_id, task_name", "task_name IS NOT NULL") + """
SELECT t.run_id, t.task_name, t.started_at,
       CASE WHEN m.last_status <> 'running' THEN m.last_at END AS finished_at,
       m.last_status AS status, t.rows_in, t.rows_out, m.msg
FROM (SELECT run_id, task_name, min(event_at) AS started_at, CAST(sum(rows_in) AS BIGINT) AS rows_in, CAST(sum(rows_out) AS BIGINT) AS rows_out
      FROM dist WHERE task_name IS NOT NULL GROUP BY run_id, task_name) t
JOIN messages m ON m.run_id = t.run_id AND m.task_name = t.task_name
"""

_SAVED = r"""
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path, line_no ORDER BY received_at DESC, line DESC, src DESC) AS rn
    FROM (SELECT DISTINCT * FROM saved_records))
  WHERE rn = 1
),
stripped AS (
  SELECT *, regexp_replace(CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END,
                           '^[ \t\r\n\f\x0B]+|[ \t\r\n\f\x0B]+$', '', 'g') AS payload
  FROM latest
)"""

REFUSED_LINES_SQL = _SAVED + """
SELECT file_path, line_no, src, line FROM stripped WHERE payload <> '' AND json_valid(payload) = false
"""

STATION_MONTH_COVERAGE_SQL = BASE + """
SELECT location AS location_name, parameter AS parameter_code,
       CAST(strftime(measured_at_utc, '%Y%m') AS INTEGER) AS month_id,
       count(DISTINCT CAST(measured_at_utc AS DATE)) AS days_with_data,
       CAST(day(last_day(any_value(CAST(measured_at_utc AS DATE)))) AS BIGINT) AS days_in_month,
       count(DISTINCT CAST(measured_at_utc AS DATE)) / day(last_day(any_value(CAST(measured_at_utc AS DATE))))
         AS coverage
FROM clean WHERE location IS NOT NULL GROUP BY ALL
"""

LOAD_QUALITY_SQL = BASE + """
SELECT load_id, status, raw_rows, dropped, rejected, clean_rows,
       CASE WHEN status = 'ok' THEN raw_rows - dropped - rejected - clean_rows END AS duplicates
FROM (
  SELECT k.load_id, any_value(c.status) AS status, count(*) AS raw_rows,
         count(*) FILTER (WHERE k.date_utc IS NULL OR k.parameter IS NULL) AS dropped,
         count(*) FILTER (WHERE rs.reason IS NOT NULL) AS rejected,
         coalesce(any_value(cl.n), 0) AS clean_rows
  FROM keyed k
  LEFT JOIN reasoned rs ON rs.raw_id = k.raw_id
  LEFT JOIN cur c ON c.load_id = k.load_id
  LEFT JOIN (SELECT load_id, count(*) AS n FROM clean GROUP BY load_id) cl ON cl.load_id = k.load_id
  GROUP BY k.load_id
)
"""

SUSPECT_VALUES_SQL = BASE + """
SELECT src, parameter_code, rows, nan_rows, infinite_rows, negative_rows, lowest FROM (
  SELECT src, parameter AS parameter_code, count(*) AS rows,
         count(*) FILTER (WHERE isnan(value_num)) AS nan_rows,
         count(*) FILTER (WHERE isinf(value_num)) AS infinite_rows,
         count(*) FILTER (WHERE value_num < 0 AND isfinite(value_num)) AS negative_rows,
         min(value_num) FILTER (WHERE value_num < 0 AND isfinite(value_num)) AS lowest
  FROM clean GROUP BY ALL
) WHERE nan_rows + infinite_rows + negative_rows > 0
"""

# The load with most landed rows (ties: smallest id), the load the one-load jobs use.
_BIGGEST_LOAD = "(SELECT load_id FROM raw GROUP BY load_id ORDER BY count(*) DESC, load_id LIMIT 1)"

SCAN_ONE_LOAD_SQL = BASE + f"""
SELECT raw_id, load_id, src, payload, loaded_at FROM raw WHERE load_id = {_BIGGEST_LOAD}
"""

NORMALIZE_ONE_LOAD_SQL = BASE + f"""
SELECT dedup_key, src, external_id, measured_at_utc, location AS location_name, latitude, longitude,
       parameter AS parameter_code, unit, value_num, load_id, raw_id, loaded_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY dedup_key ORDER BY loaded_at, raw_id) AS rn
  FROM reasoned WHERE reason IS NULL AND load_id = {_BIGGEST_LOAD}
) WHERE rn = 1
"""

QUARANTINE_RUN_SQL = BASE + """
SELECT 'normalize_from_raw' AS step, count(*) AS affected FROM clean
UNION ALL
SELECT 'load_star_from_clean', count(*) FROM clean WHERE location IS NOT NULL
"""

STAR_COUNTS_SQL = BASE + """
SELECT 'dim_parameter' AS table_name, count(DISTINCT parameter) AS rows_added FROM clean
UNION ALL
SELECT 'dim_location', count(*) FROM (
  SELECT DISTINCT src, location, latitude, longitude FROM clean WHERE location IS NOT NULL)
UNION ALL
SELECT 'dim_date', coalesce(date_diff('day', CAST(min(measured_at_utc) AS DATE), CAST(max(measured_at_utc) AS DATE)) + 1, 0)
FROM clean
UNION ALL
SELECT 'fact_measurement', count(*) FROM clean WHERE location IS NOT NULL
"""

WAITING_LOADS_INSERT_SQL = BASE + """
SELECT dedup_key, load_id, raw_id, measured_at_utc, parameter AS parameter_code, value_num
FROM (
  SELECT *, row_number() OVER (PARTITION BY dedup_key ORDER BY loaded_at, raw_id) AS rn
  FROM reasoned WHERE reason IS NULL AND load_id NOT IN (SELECT load_id FROM ok_loads)
) WHERE rn = 1 AND dedup_key NOT IN (SELECT dedup_key FROM clean)
"""

SEQUENTIAL_REPLAY_SQL = BASE + """
, ordered AS (
  SELECT load_id, row_number() OVER (ORDER BY recorded_at, load_id) AS position FROM cur WHERE status = 'ok'
)
SELECT dedup_key, load_id, raw_id FROM (
  SELECT e.dedup_key, e.load_id, e.raw_id,
         row_number() OVER (PARTITION BY e.dedup_key ORDER BY o.position, e.loaded_at, e.raw_id) AS rn
  FROM eligible e JOIN ordered o ON o.load_id = e.load_id WHERE e.reason IS NULL
) WHERE rn = 1
"""

CATCH_UP_SQL = BASE + """
, cut AS (
  SELECT make_timestamp(CAST((min(epoch_us(recorded_at)) + max(epoch_us(recorded_at))) // 2 AS BIGINT)) AS t FROM reg
),
ok_then AS (
  SELECT load_id FROM (
    SELECT load_id, status, row_number() OVER (PARTITION BY load_id ORDER BY recorded_at DESC) AS rn
    FROM reg WHERE recorded_at <= (SELECT t FROM cut))
  WHERE rn = 1 AND status = 'ok'
),
stored_then AS (
  SELECT DISTINCT dedup_key FROM reasoned WHERE reason IS NULL AND load_id IN (SELECT load_id FROM ok_then)
)
SELECT dedup_key, src, measured_at_utc, location AS location_name, parameter AS parameter_code, value_num,
       load_id, raw_id
FROM clean WHERE dedup_key NOT IN (SELECT dedup_key FROM stored_then)
"""

UNREGISTERED_LOADS_SQL = BASE + """
SELECT load_id, min(src) AS src, 'ok' AS status, count(*) AS rows_ingested, min(loaded_at) AS started_at,
       max(loaded_at) AS finished_at, NULL::VARCHAR AS src_ref, NULL::VARCHAR AS checksum
FROM raw WHERE load_id NOT IN (SELECT load_id FROM reg) GROUP BY load_id
"""

LANDING_SUMMARY_SQL = _SAVED + """
, deliveries AS (
  SELECT file_path, max(n) AS deliveries FROM (
    SELECT file_path, line_no, count(*) AS n FROM saved_records GROUP BY file_path, line_no) GROUP BY file_path
)
SELECT s.file_path, any_value(f.src) AS src, any_value(d.deliveries) AS deliveries, count(*) AS lines,
       count(*) FILTER (WHERE s.payload = '') AS blank,
       count(*) FILTER (WHERE s.payload <> '' AND NOT json_valid(s.payload)) AS refused,
       count(*) FILTER (WHERE s.payload <> '' AND json_valid(s.payload)) AS landed
FROM stripped s JOIN deliveries d ON d.file_path = s.file_path
JOIN (SELECT file_path, min(src) AS src FROM saved_records GROUP BY file_path) f ON f.file_path = s.file_path
GROUP BY s.file_path
"""

# Parameters of the parameterised jobs, as SQL literals (the same values the jobs use).
_SERIES = dict(station="Brannock Yard", code="pm25", start="2024-01-15 00:00:00", end="2024-04-15 00:00:00")
_DASHBOARD = dict(first="2024-02-15", last="2024-04-10", code="no2")

_UNIT_DEFAULT = """
unit_default AS (
  SELECT parameter AS parameter_code, arg_min(unit, (loaded_at, raw_id)) AS unit_default FROM clean GROUP BY parameter
)"""

STATION_SERIES_SQL = BASE + "," + _UNIT_DEFAULT + f"""
SELECT c.dedup_key AS fact_dedup_key, c.measured_at_utc, c.value_num, c.src, c.latitude, c.longitude,
       u.unit_default, c.load_id
FROM clean c JOIN unit_default u ON u.parameter_code = c.parameter
WHERE c.location = '{_SERIES["station"]}' AND c.parameter = '{_SERIES["code"]}'
  AND c.measured_at_utc >= TIMESTAMP '{_SERIES["start"]}' AND c.measured_at_utc < TIMESTAMP '{_SERIES["end"]}'
"""

DASHBOARD_RANGE_SQL = BASE + f"""
SELECT * FROM (
  SELECT CAST(measured_at_utc AS DATE) AS date_id, location AS location_name, parameter AS parameter_code,
         avg(value_num) AS value_avg, min(value_num) AS value_min, max(value_num) AS value_max, count(*) AS samples
  FROM clean WHERE location IS NOT NULL GROUP BY ALL
) WHERE date_id BETWEEN DATE '{_DASHBOARD["first"]}' AND DATE '{_DASHBOARD["last"]}'
    AND parameter_code = '{_DASHBOARD["code"]}'
"""

UNIT_CONFLICTS_SQL = BASE + "," + _UNIT_DEFAULT + """
SELECT c.parameter AS parameter_code, list_sort(list(DISTINCT c.unit)) AS units, any_value(u.unit_default) AS unit_default,
       count(*) FILTER (WHERE c.unit IS DISTINCT FROM u.unit_default) AS other_rows
FROM clean c JOIN unit_default u ON u.parameter_code = c.parameter
GROUP BY c.parameter HAVING count(DISTINCT c.unit) >= 2
"""

_ONE_LOAD_CLEAN = f"""
, one_load AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY dedup_key ORDER BY loaded_at, raw_id) AS rn
    FROM reasoned WHERE reason IS NULL AND load_id = {_BIGGEST_LOAD}
  ) WHERE rn = 1
)"""

ONE_LOAD_RUN_SQL = BASE + _ONE_LOAD_CLEAN + """
SELECT 'normalize_from_raw' AS step, count(*) AS affected FROM one_load
UNION ALL
SELECT 'load_star_from_clean', count(*) FROM one_load WHERE location IS NOT NULL
"""

ONE_LOAD_STAR_SQL = BASE + _ONE_LOAD_CLEAN + """
SELECT 'dim_parameter' AS table_name, count(DISTINCT parameter) AS rows_added FROM one_load
UNION ALL
SELECT 'dim_location', count(*) FROM (
  SELECT DISTINCT src, location, latitude, longitude FROM one_load WHERE location IS NOT NULL)
UNION ALL
SELECT 'dim_date', coalesce(date_diff('day', CAST(min(measured_at_utc) AS DATE), CAST(max(measured_at_utc) AS DATE)) + 1, 0)
FROM one_load
UNION ALL
SELECT 'fact_measurement', count(*) FROM one_load WHERE location IS NOT NULL
"""

FACTS_BY_NAME_SQL = BASE + """
SELECT dedup_key AS fact_dedup_key, CAST(measured_at_utc AS DATE) AS date_id, measured_at_utc, value_num, load_id,
       location AS location_name, parameter AS parameter_code
FROM clean WHERE location IS NOT NULL
"""

ROLLING_DAY_MEAN_SQL = BASE + """
SELECT DISTINCT location_name, parameter_code, measured_at_utc, avg(value_num) OVER day_before AS value_avg, count(*) OVER day_before AS samples
FROM (SELECT location AS location_name, parameter AS parameter_code, measured_at_utc, value_num FROM clean WHERE location IS NOT NULL)
WINDOW day_before AS (PARTITION BY location_name, parameter_code ORDER BY measured_at_utc
                      RANGE BETWEEN INTERVAL '86399.999999 seconds' PRECEDING AND CURRENT ROW)
"""

LATEST_READINGS_SQL = BASE + """
SELECT src, external_id, measured_at_utc, location_name, parameter_code, value_num, unit, raw_id, load_id, versions FROM (
  SELECT src, external_id, measured_at_utc, location AS location_name, parameter AS parameter_code, value_num, unit, raw_id, load_id,
         count(DISTINCT dedup_key) OVER (PARTITION BY src, external_id, measured_at_utc, location, parameter) AS versions,
         row_number() OVER (PARTITION BY src, external_id, measured_at_utc, location, parameter ORDER BY loaded_at DESC, raw_id DESC) AS rn
  FROM eligible WHERE reason IS NULL AND location IS NOT NULL)
WHERE rn = 1
"""

PAYLOAD_KEY_PROFILE_SQL = BASE + """
, keys AS (
  SELECT raw_id, key AS field, arg_max(json_type, id) AS type FROM (SELECT r.raw_id, j.key, j.type AS json_type, j.id FROM raw r, json_each(r.payload) j
                                                                   WHERE json_type(r.payload) = 'OBJECT') GROUP BY ALL
  UNION ALL SELECT raw_id, NULL, json_type(payload) FROM raw WHERE json_type(payload) <> 'OBJECT'
)
SELECT src, field, CASE type WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                             WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       count(*) AS rows, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM keys JOIN raw USING (raw_id) GROUP BY ALL
"""

RAW_LAYOUT_SQL = BASE + """
SELECT load_id, count(*) AS rows, sum(octet_length(encode(payload)))::BIGINT AS payload_bytes, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at
FROM raw GROUP BY load_id
"""

WITHDRAWN_LOAD_SQL = BASE + """
, withdrawn AS (SELECT load_id FROM raw WHERE load_id IN (SELECT load_id FROM ok_loads) GROUP BY load_id ORDER BY count(*) DESC, load_id LIMIT 1)
SELECT dedup_key AS fact_dedup_key, measured_at_utc::DATE AS date_id, measured_at_utc, value_num, load_id, location AS location_name, latitude, longitude,
       parameter AS parameter_code
FROM (SELECT *, row_number() OVER (PARTITION BY dedup_key ORDER BY loaded_at, raw_id) AS rn
      FROM eligible WHERE reason IS NULL AND load_id NOT IN (SELECT load_id FROM withdrawn))
WHERE rn = 1 AND location IS NOT NULL
"""

NEARBY_LOCATIONS_SQL = BASE + """
, members AS (
  SELECT DISTINCT src, location AS location_name, latitude, longitude FROM clean
  WHERE location IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
)
SELECT * FROM (
  SELECT a.src AS src_a, a.location_name AS location_name_a, a.latitude AS latitude_a, a.longitude AS longitude_a,
         b.src AS src_b, b.location_name AS location_name_b, b.latitude AS latitude_b, b.longitude AS longitude_b,
         2 * 6371000 * asin(least(1, sqrt(sin(radians(b.latitude - a.latitude) / 2) ** 2
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2))) AS distance_m
  FROM members a JOIN members b ON (a.src, a.location_name, a.latitude, a.longitude) < (b.src, b.location_name, b.latitude, b.longitude))
WHERE distance_m <= 2000
"""

STUCK_SENSORS_SQL = BASE + """
, times AS (
  SELECT src, location AS location_name, parameter AS parameter_code, measured_at_utc,
         CASE WHEN min(value_num) = max(value_num) THEN min(value_num) END AS v
  FROM clean WHERE location IS NOT NULL AND value_num IS NOT NULL AND NOT isnan(value_num) GROUP BY ALL
), marked AS (
  SELECT *, coalesce(v = lag(v) OVER series, false) AS goes_on FROM times WINDOW series AS (PARTITION BY src, location_name, parameter_code ORDER BY measured_at_utc)
), numbered AS (
  SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY src, location_name, parameter_code ORDER BY measured_at_utc) AS number FROM marked
)
SELECT src, location_name, parameter_code, min(measured_at_utc) AS started_at, max(measured_at_utc) AS ended_at, any_value(v) AS value_num, count(*) AS times
FROM numbered WHERE v IS NOT NULL GROUP BY src, location_name, parameter_code, number HAVING count(*) >= 3
"""

ARCHIVED_MONTHS_SQL = BASE + """
, ok_then AS (
  SELECT load_id FROM (
    SELECT load_id, status, row_number() OVER (PARTITION BY load_id ORDER BY recorded_at DESC) AS rn
    FROM reg WHERE recorded_at <= TIMESTAMP '2024-04-01')
  WHERE rn = 1 AND status = 'ok'
),
stored AS (
  SELECT dedup_key, any_value(year(measured_at_utc) * 100 + month(measured_at_utc))::INT AS month_id, bool_or(load_id IN (SELECT load_id FROM ok_then)) AS early
  FROM reasoned
  WHERE reason IS NULL AND location IS NOT NULL AND load_id IN (SELECT load_id FROM ok_then UNION SELECT load_id FROM ok_loads)
  GROUP BY dedup_key
)
SELECT month_id, count(*) FILTER (WHERE early AND month_id < 202402) AS archived_rows,
       count(*) FILTER (WHERE NOT (early AND month_id < 202402)) AS live_rows, count(*) AS samples
FROM stored GROUP BY month_id
"""
