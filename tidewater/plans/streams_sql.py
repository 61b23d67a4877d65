"""DuckDB statements that state what the streaming jobs return, computed in batch."""

from tidewater.plans.sensors_sql import _SENSOR_COLS, POLLUTION_TYPED_SQL, SENSOR_TYPED_SQL

STREAM_POLLUTION_INGEST_SQL = POLLUTION_TYPED_SQL + """
SELECT file_name, line_no, ozone, particullate_matter, carbon_monoxide, sulfure_dioxide, nitrogen_dioxide,
       longitude, latitude, timestamp
FROM v WHERE valid AND file_name LIKE '%.csv'
"""

STREAM_SENSOR_INGEST_SQL = SENSOR_TYPED_SQL + (
    "SELECT file_name, line_no, " + ", ".join(_SENSOR_COLS) + " FROM v WHERE valid AND file_name LIKE '%.txt'")

STREAM_MIN_OZONE_SQL = POLLUTION_TYPED_SQL + """
, e AS (SELECT longitude, latitude, ozone, CAST(epoch(timestamp) AS BIGINT) AS t
        FROM v WHERE valid AND file_name LIKE '%.csv'),
w AS (SELECT (t // 15 - k) * 15 AS ws, longitude, latitude, ozone FROM e, range(0, 3) r(k))
SELECT CAST(make_timestamp(ws * 1000000) AS TIMESTAMP) AS window_start,
       CAST(make_timestamp((ws + 45) * 1000000) AS TIMESTAMP) AS window_end,
       longitude, latitude, min(ozone) AS min_ozone
FROM w GROUP BY ws, longitude, latitude
"""

STREAM_MAX_SOLAR_CURRENT_SQL = SENSOR_TYPED_SQL + """
, e AS (SELECT station_id, solar_current, epoch_time AS t FROM v WHERE valid AND file_name LIKE '%.txt'),
w AS (SELECT (t // 10 - k) * 10 AS ws, station_id, solar_current FROM e, range(0, 6) r(k))
SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 60) * 1000000) AS window_end,
       station_id, max(solar_current) AS max_solar_current
FROM w GROUP BY ws, station_id
"""

STREAM_STATION_UPTIME_SQL = SENSOR_TYPED_SQL + """
, r AS (SELECT station_id, epoch_time AS t FROM v WHERE valid AND file_name LIKE '%.txt'),
g AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY station_id ORDER BY t) > 120, false)::INT AS begins FROM r),
n AS (SELECT *, sum(begins) OVER (PARTITION BY station_id ORDER BY t) AS no FROM g),
p AS (SELECT station_id, min(t) AS period_start, max(t) AS period_end, count(*) AS n_readings FROM n GROUP BY station_id, no)
SELECT *, lead(period_start) OVER (PARTITION BY station_id ORDER BY period_start) - period_end AS silence_secs FROM p
"""
