"""DuckDB statements that state what the sensor merge, audit and round-trip jobs return."""

POLLUTION_TYPED_SQL = r"""
WITH s AS (SELECT file_name, line_no, string_split(line, ',') AS p FROM pollution_lines),
t AS (SELECT file_name, line_no, len(p) AS n,
  CASE WHEN regexp_full_match(p[1], '[+-]?[0-9]+') THEN TRY_CAST(p[1] AS INTEGER) END AS ozone,
  CASE WHEN regexp_full_match(p[2], '[+-]?[0-9]+') THEN TRY_CAST(p[2] AS INTEGER) END AS particullate_matter,
  CASE WHEN regexp_full_match(p[3], '[+-]?[0-9]+') THEN TRY_CAST(p[3] AS INTEGER) END AS carbon_monoxide,
  CASE WHEN regexp_full_match(p[4], '[+-]?[0-9]+') THEN TRY_CAST(p[4] AS INTEGER) END AS sulfure_dioxide,
  CASE WHEN regexp_full_match(p[5], '[+-]?[0-9]+') THEN TRY_CAST(p[5] AS INTEGER) END AS nitrogen_dioxide,
  TRY_CAST(p[6] AS DOUBLE) AS longitude, TRY_CAST(p[7] AS DOUBLE) AS latitude,
  CASE WHEN regexp_full_match(p[8], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN TRY_CAST(p[8] AS TIMESTAMP) END AS timestamp
  FROM s),
v AS (SELECT *, COALESCE(n = 8 AND ozone IS NOT NULL AND particullate_matter IS NOT NULL
        AND carbon_monoxide IS NOT NULL AND sulfure_dioxide IS NOT NULL AND nitrogen_dioxide IS NOT NULL
        AND longitude IS NOT NULL AND latitude IS NOT NULL AND timestamp IS NOT NULL, false) AS valid FROM t)
"""

POLLUTION_MERGE_SQL = POLLUTION_TYPED_SQL + """
SELECT ozone, particullate_matter, carbon_monoxide, sulfure_dioxide, nitrogen_dioxide,
       longitude, latitude, timestamp
FROM v WHERE valid AND file_name LIKE '%.csv'
"""

_SENSOR_INTS = ["station_id", "year", "month", "day", "hour", "minute", "second"]
_SENSOR_DOUBLES = ["conf_time", "data_time", "radio_cycle", "radio_power", "radio_freq",
                   "prim_volt", "sec_volt", "solar_current", "global_current", "energy"]
_SENSOR_COLS = _SENSOR_INTS + ["epoch_time", "seq_number"] + _SENSOR_DOUBLES


def _int(i: int, name: str, kind: str = "INTEGER") -> str:
    return f"CASE WHEN regexp_full_match(p[{i}], '[+-]?[0-9]+') THEN TRY_CAST(p[{i}] AS {kind}) END AS {name}"


SENSOR_TYPED_SQL = (
    "WITH s AS (SELECT file_name, line_no, string_split(line, ' ') AS p FROM sensor_lines),\n"
    "t AS (SELECT file_name, line_no, len(p) AS n, "
    + ", ".join([_int(i + 1, c) for i, c in enumerate(_SENSOR_INTS)]
                + [_int(8, "epoch_time", "BIGINT"), _int(9, "seq_number")]
                + [f"TRY_CAST(p[{10 + i}] AS DOUBLE) AS {c}" for i, c in enumerate(_SENSOR_DOUBLES)])
    + " FROM s),\n"
    "v AS (SELECT *, COALESCE(n = 19 AND "
    + " AND ".join(f"{c} IS NOT NULL" for c in _SENSOR_COLS)
    + ", false) AS valid FROM t)\n")

SENSOR_LOG_MERGE_SQL = SENSOR_TYPED_SQL + (
    "SELECT " + ", ".join(_SENSOR_COLS) + " FROM v WHERE valid AND file_name LIKE '%.txt'")

LINE_VALIDATION_AUDIT_SQL = (
    "WITH pol AS (" + POLLUTION_TYPED_SQL.replace("\n", " ")
    + " SELECT 'pollution' AS source, file_name, file_name LIKE '%.csv' AS in_scope, count(*) AS n_lines,"
    " count(*) FILTER (WHERE valid) AS n_valid, count(*) - count(*) FILTER (WHERE valid) AS n_invalid"
    " FROM v GROUP BY file_name),\n"
    "sen AS (" + SENSOR_TYPED_SQL.replace("\n", " ")
    + " SELECT 'sensor' AS source, file_name, file_name LIKE '%.txt' AS in_scope, count(*) AS n_lines,"
    " count(*) FILTER (WHERE valid) AS n_valid, count(*) - count(*) FILTER (WHERE valid) AS n_invalid"
    " FROM v GROUP BY file_name)\n"
    "SELECT * FROM pol UNION ALL SELECT * FROM sen")

SENSOR_VALUE_ROUNDTRIP_SQL = """
SELECT sensor_id, count(*) AS n_readings, avg(CAST(reading AS DOUBLE)) AS mean_reading
FROM sensor_values GROUP BY sensor_id
"""

OZONE_DAILY_MAX_SQL = POLLUTION_TYPED_SQL + """
, h AS (SELECT longitude, latitude, date_trunc('hour', timestamp) AS hour_at, avg(ozone) AS ozone
        FROM v WHERE valid AND file_name LIKE '%.csv' GROUP BY ALL),
m AS (SELECT a.longitude, a.latitude, a.hour_at, avg(b.ozone) AS mean
      FROM h a JOIN h b ON a.longitude = b.longitude AND a.latitude = b.latitude
       AND b.hour_at BETWEEN a.hour_at - INTERVAL 7 HOUR AND a.hour_at
      GROUP BY ALL HAVING count(*) >= 6)
SELECT longitude, latitude, CAST(hour_at AS DATE) AS day, max(mean) AS max_mean_ozone,
       CAST(first(hour(hour_at) ORDER BY round(mean, 6) DESC, hour_at) AS INTEGER) AS last_hour
FROM m GROUP BY ALL
"""
