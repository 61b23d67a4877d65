"""DuckDB statements that state what the trip operators return."""

TRIP_CLASS_SQL = """
WITH c AS (
  SELECT *, CASE WHEN COALESCE(
           pickup_longitude BETWEEN -74 AND -73.95 AND pickup_latitude BETWEEN 40.75 AND 40.8
       AND dropoff_longitude BETWEEN -74 AND -73.95 AND dropoff_latitude BETWEEN 40.75 AND 40.8
       AND NOT isnan(pickup_longitude) AND NOT isnan(pickup_latitude)
       AND NOT isnan(dropoff_longitude) AND NOT isnan(dropoff_latitude), false) THEN 3 ELSE 0 END
     + CASE WHEN passenger_count = 1 THEN 0 WHEN passenger_count IN (2, 3) THEN 1 ELSE 2 END AS trip_class
  FROM taxi_trips WHERE passenger_count IS NOT NULL
)
"""

TRIP_CLASS_SPLIT_SQL = TRIP_CLASS_SQL + "SELECT * REPLACE (CAST(trip_class AS INTEGER) AS trip_class) FROM c"

TRIPS_PER_CLASS_SQL = TRIP_CLASS_SQL + """
SELECT CAST(trip_class AS INTEGER) AS trip_class, count(*) AS n_trips FROM c GROUP BY 1
"""

DISTINCT_VEHICLES_PER_CLASS_SQL = TRIP_CLASS_SQL + """
SELECT CAST(trip_class AS INTEGER) AS trip_class, count(DISTINCT medallion) AS n_vehicles FROM c GROUP BY 1
"""

PARTITIONED_TRIP_STATS_SQL = TRIP_CLASS_SQL + """
SELECT CAST(trip_class AS INTEGER) AS trip_class, medallion, min(trip_time_in_secs) AS min_secs,
       max(trip_time_in_secs) AS max_secs, sum(trip_time_in_secs) AS total_secs
FROM c WHERE trip_time_in_secs IS NOT NULL GROUP BY 1, 2
"""

VEHICLE_TRIP_TIME_STATS_SQL = """
SELECT medallion, min(trip_time_in_secs) AS min_secs, max(trip_time_in_secs) AS max_secs,
       sum(trip_time_in_secs) AS total_secs,
       medallion || chr(9) || printf('(%.1f, %.1f) total: %.1f', min(trip_time_in_secs),
              max(trip_time_in_secs), sum(trip_time_in_secs)) AS report_line
FROM taxi_trips WHERE trip_time_in_secs IS NOT NULL GROUP BY medallion
"""

TRIP_TIME_STATS_BY_HOUR_SQL = """
SELECT CAST(hour(pickup_datetime) AS INTEGER) AS hour, medallion,
       if(bool_or(isnan(trip_time_in_secs)), 'NaN'::DOUBLE, min(trip_time_in_secs)) AS min_secs,
       max(trip_time_in_secs) AS max_secs, sum(trip_time_in_secs) AS total_secs
FROM taxi_trips WHERE trip_time_in_secs IS NOT NULL GROUP BY ALL
"""

DISTINCT_VEHICLES_SQL = "SELECT count(DISTINCT medallion) AS n_vehicles FROM taxi_trips"

LONGEST_TOTAL_VEHICLE_SQL = """
SELECT medallion, min(trip_time_in_secs) AS min_secs, max(trip_time_in_secs) AS max_secs,
       sum(trip_time_in_secs) AS total_secs
FROM taxi_trips WHERE trip_time_in_secs IS NOT NULL GROUP BY medallion
ORDER BY total_secs DESC, medallion LIMIT 1
"""

VALIDATE_TRIPS_SQL = """
SELECT * FROM taxi_trips
WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL AND passenger_count IS NOT NULL
  AND trip_time_in_secs IS NOT NULL AND pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL
  AND dropoff_longitude IS NOT NULL AND dropoff_latitude IS NOT NULL
"""
