"""DuckDB statements that state what the fare operators return.

They run over the Parquet tables registered as views under their own names and
serve as independent checks of the Spark plans.
"""

FARE_PARSE_SQL = r"""
WITH split AS (
  SELECT file_name, line_no, line, string_split(line, ',') AS p FROM fare_lines
), typed AS (
  SELECT file_name, line_no, line, len(p) AS n_fields,
         CASE WHEN regexp_full_match(p[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN TRY_CAST(p[3] AS TIMESTAMP) END AS pickup_datetime,
         TRY_CAST(p[7] AS DOUBLE) AS plon, TRY_CAST(p[8] AS DOUBLE) AS plat,
         TRY_CAST(p[9] AS DOUBLE) AS dlon, TRY_CAST(p[10] AS DOUBLE) AS dlat,
         TRY_CAST(p[17] AS DECIMAL(12,2)) AS total_amount
  FROM split
), flagged AS (
  SELECT *, COALESCE(n_fields >= 17 AND pickup_datetime IS NOT NULL AND plon IS NOT NULL
                     AND plat IS NOT NULL AND dlon IS NOT NULL AND dlat IS NOT NULL
                     AND total_amount IS NOT NULL, false) AS valid,
         CASE WHEN isfinite(plon) THEN TRY_CAST(trunc((plon + 74.913585e0) / 0.011972e0 + 1e0) AS INTEGER) END AS px,
         CASE WHEN isfinite(plat) THEN TRY_CAST(trunc((41.474937e0 - plat) / 0.008983112e0 + 1e0) AS INTEGER) END AS py,
         CASE WHEN isfinite(dlon) THEN TRY_CAST(trunc((dlon + 74.913585e0) / 0.011972e0 + 1e0) AS INTEGER) END AS dx,
         CASE WHEN isfinite(dlat) THEN TRY_CAST(trunc((41.474937e0 - dlat) / 0.008983112e0 + 1e0) AS INTEGER) END AS dy
  FROM typed
), fares AS (
  SELECT *, COALESCE(px BETWEEN 0 AND 150 AND py BETWEEN 0 AND 150
                     AND dx BETWEEN 0 AND 150 AND dy BETWEEN 0 AND 150, false) AS in_grid
  FROM flagged
)
"""

FARE_FILTER_AUDIT_SQL = FARE_PARSE_SQL + """
SELECT count(*) AS n_total,
       count(*) FILTER (WHERE valid AND total_amount > 0 AND in_grid) AS n_kept,
       count(*) FILTER (WHERE NOT valid) AS n_invalid,
       count(*) - count(*) FILTER (WHERE valid AND total_amount > 0 AND in_grid) AS n_rejected
FROM fares
"""

FARE_GRID_FILTER_SQL = FARE_PARSE_SQL + """
SELECT file_name, line_no, line FROM fares WHERE valid AND total_amount > 0 AND in_grid
"""

FARE_CELLS_SQL = FARE_PARSE_SQL + """
SELECT file_name, line_no, px AS pickup_x, py AS pickup_y, dx AS dropoff_x, dy AS dropoff_y, in_grid
FROM fares WHERE valid
"""

SCAN_FARES_SQL = r"""
WITH split AS (SELECT file_name, line_no, string_split(line, ',') AS p FROM fare_lines),
typed AS (
  SELECT file_name, line_no, p[1] AS medallion, p[2] AS hack_license,
         CASE WHEN regexp_full_match(p[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN TRY_CAST(p[3] AS TIMESTAMP) END AS pickup_datetime,
         TRY_CAST(p[7] AS DOUBLE) AS pickup_longitude, TRY_CAST(p[8] AS DOUBLE) AS pickup_latitude,
         TRY_CAST(p[9] AS DOUBLE) AS dropoff_longitude, TRY_CAST(p[10] AS DOUBLE) AS dropoff_latitude,
         TRY_CAST(p[17] AS DECIMAL(12,2)) AS total_amount, len(p) AS n_fields
  FROM split)
SELECT * EXCLUDE (n_fields) FROM typed
WHERE n_fields >= 17 AND pickup_datetime IS NOT NULL AND pickup_longitude IS NOT NULL
  AND pickup_latitude IS NOT NULL AND dropoff_longitude IS NOT NULL
  AND dropoff_latitude IS NOT NULL AND total_amount IS NOT NULL
"""

HOURLY_CELL_TOTALS_SQL = FARE_PARSE_SQL + """
SELECT CAST(hour(pickup_datetime) AS INTEGER) AS hour, px AS cell_x, py AS cell_y,
       count(*) AS n_rides, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue
FROM fares WHERE valid AND total_amount > 0 AND in_grid
GROUP BY 1, 2, 3
"""

HOURLY_HOTSPOTS_SQL = FARE_PARSE_SQL + """
, totals AS (
  SELECT CAST(hour(pickup_datetime) AS INTEGER) AS hour, px AS cell_x, py AS cell_y,
         count(*) AS n_rides, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue
  FROM fares WHERE valid AND total_amount > 0 AND in_grid GROUP BY 1, 2, 3
), busiest AS (
  SELECT hour, cell_x, cell_y, n_rides,
         row_number() OVER (PARTITION BY hour ORDER BY n_rides DESC, cell_x, cell_y) AS rn FROM totals
), top AS (
  SELECT hour, cell_x, cell_y, revenue,
         row_number() OVER (PARTITION BY hour ORDER BY revenue DESC, cell_x, cell_y) AS rn FROM totals
)
SELECT b.hour, b.cell_x AS busiest_x, b.cell_y AS busiest_y, b.n_rides,
       t.cell_x AS top_x, t.cell_y AS top_y, t.revenue
FROM busiest b JOIN top t ON b.hour = t.hour AND t.rn = 1
WHERE b.rn = 1
"""

HOURLY_HOTSPOT_REPORT_SQL = "WITH hot AS (" + HOURLY_HOTSPOTS_SQL.replace("\n", "\n  ") + """)
SELECT hour, 1 AS line_no, CAST(hour AS VARCHAR) AS text FROM hot
UNION ALL
SELECT hour, 2, 'Cell (' || busiest_x || ', ' || busiest_y || ') -> ' || n_rides FROM hot
UNION ALL
SELECT hour, 3, 'Cell (' || top_x || ', ' || top_y || ') -> ' || printf('%.2f', revenue) FROM hot
"""

FARE_REJECT_REASONS_SQL = FARE_PARSE_SQL + """
SELECT CASE WHEN n_fields < 17 THEN 'too_few_fields'
            WHEN pickup_datetime IS NULL THEN 'bad_pickup_time'
            WHEN plon IS NULL OR plat IS NULL OR dlon IS NULL OR dlat IS NULL THEN 'bad_coordinate'
            WHEN total_amount IS NULL THEN 'bad_amount'
            WHEN total_amount <= 0 THEN 'non_positive_total'
            WHEN NOT in_grid THEN 'outside_grid'
            ELSE 'kept' END AS reason,
       count(*) AS n_lines
FROM fares GROUP BY 1
"""

HOURLY_TOP_ROUTES_SQL = FARE_PARSE_SQL + """
, routes AS (
  SELECT CAST(hour(pickup_datetime) AS INTEGER) AS hour, px, py, dx, dy,
         count(*) AS n_rides, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue
  FROM fares WHERE valid AND total_amount > 0 AND in_grid GROUP BY ALL
)
SELECT hour, row_number() OVER (PARTITION BY hour ORDER BY n_rides DESC, px, py, dx, dy)::INT AS rank,
       px AS pickup_x, py AS pickup_y, dx AS dropoff_x, dy AS dropoff_y, n_rides, revenue
FROM routes QUALIFY rank <= 10
"""

WAITING_TIME_BY_CELL_SQL = FARE_PARSE_SQL + """
, timed AS (
  SELECT string_split(line, ',')[1] AS vehicle, pickup_datetime AS p, dx, dy,
         CASE WHEN regexp_full_match(string_split(line, ',')[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN TRY_CAST(string_split(line, ',')[4] AS TIMESTAMP) END AS d
  FROM fares WHERE valid AND total_amount > 0 AND in_grid
), later AS (SELECT * FROM timed WHERE d > p),
waits AS (SELECT a.*, epoch(b.p) - epoch(a.d) AS wait
          FROM later a ASOF LEFT JOIN (SELECT DISTINCT vehicle, p FROM later) b ON a.vehicle = b.vehicle AND a.d <= b.p)
SELECT CAST(hour(d) AS INTEGER) AS hour, dx AS cell_x, dy AS cell_y, count(*) AS n_dropoffs,
       count(wait) AS n_waits, median(wait) AS median_wait_secs
FROM waits GROUP BY 1, 2, 3
"""
