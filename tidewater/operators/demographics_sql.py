"""DuckDB statements that state what the mortality and name operators return."""

MORTALITY_REPORT_SQL = """
WITH months AS (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13)),
mid AS (SELECT month_of_death AS month, count(*) AS n,
               count(*) FILTER (WHERE sex = 'M' AND marital_status = 'M') AS m
        FROM death_records WHERE age >= 45 AND age < 65 AND month_of_death IS NOT NULL GROUP BY 1),
peak AS (SELECT day_of_week, count(*) AS n FROM death_records WHERE age > 50 GROUP BY 1
         ORDER BY n DESC, day_of_week LIMIT 1)
SELECT 'women_june' AS question, CAST(NULL AS INTEGER) AS key,
       CAST(count(*) FILTER (WHERE sex = 'F' AND month_of_death = 6) AS DOUBLE) AS value FROM death_records
UNION ALL SELECT 'autopsied', NULL, count(*) FILTER (WHERE autopsy = 'Y') FROM death_records
UNION ALL SELECT 'accidents', NULL, count(*) FILTER (WHERE manner_of_death = 1) FROM death_records
UNION ALL SELECT 'distinct_ages', NULL, count(DISTINCT age) FROM death_records
UNION ALL SELECT 'peak_weekday_over_50', day_of_week, n FROM peak
UNION ALL SELECT 'deaths_45_64_by_month', months.month, NULLIF(mid.n, 0)
          FROM months LEFT JOIN mid ON months.month = mid.month
UNION ALL SELECT 'married_men_45_64_month_share', months.month,
          CASE WHEN mid.m > 0 THEN mid.m / (SELECT sum(m) FROM mid) END
          FROM months LEFT JOIN mid ON months.month = mid.month
"""

DEATHS_BY_MONTH_MEN_SQL = """
WITH months AS (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13)),
c AS (SELECT month_of_death AS month, count(*) AS n FROM death_records
      WHERE sex = 'M' AND age >= 45 AND age < 65 GROUP BY 1)
SELECT months.month, c.n AS n_deaths FROM months LEFT JOIN c ON months.month = c.month
"""

PEAK_WEEKDAY_MEN_OVER_50_SQL = """
SELECT day_of_week, count(*) AS n_deaths FROM death_records WHERE sex = 'M' AND age > 50
GROUP BY 1 ORDER BY n_deaths DESC, day_of_week LIMIT 1
"""

BIRTHS_BY_ID_SQL = "SELECT id, CAST(sum(count) AS BIGINT) AS births FROM baby_names GROUP BY id"

TOP_NAMES_BY_TOTAL_SQL = """
SELECT CAST(row_number() OVER (ORDER BY births DESC, name) AS INTEGER) AS rank, name, births
FROM (SELECT name, CAST(sum(count) AS BIGINT) AS births FROM baby_names WHERE gender = 'M' GROUP BY name)
ORDER BY births DESC, name LIMIT 10
"""

RAREST_FEMALE_NAME_BY_TOTAL_SQL = """
SELECT name, CAST(sum(count) AS BIGINT) AS births FROM baby_names WHERE gender = 'F'
GROUP BY name ORDER BY births, name LIMIT 1
"""

MARY_FEMALE_SHARE_BY_YEAR_SQL = """
SELECT year, CAST(sum(count) AS BIGINT) AS births,
       CAST(COALESCE(sum(count) FILTER (WHERE name = 'Mary'), 0) AS BIGINT) AS mary_births,
       100.0e0 * COALESCE(sum(count) FILTER (WHERE name = 'Mary'), 0) / sum(count) AS pct
FROM baby_names WHERE gender = 'F' GROUP BY year
"""

BABY_NAME_REPORT_SQL = """
WITH r AS (SELECT * FROM baby_names WHERE id IS NOT NULL AND name IS NOT NULL AND year IS NOT NULL
           AND gender IS NOT NULL AND state IS NOT NULL AND count IS NOT NULL),
y AS (SELECT year, sum(count) FILTER (WHERE gender = 'F') AS girls,
             sum(count) FILTER (WHERE name = 'Mary') AS mary, sum(count) AS births FROM r GROUP BY year)
(SELECT 'rarest_female_record' AS question, 1 AS rank, name AS key, CAST(count AS DOUBLE) AS value
 FROM r WHERE gender = 'F' ORDER BY count, id, name, state, year LIMIT 1)
UNION ALL
(SELECT 'top_male_records', CAST(row_number() OVER (ORDER BY count DESC, id, name, state, year) AS INTEGER),
        name, count FROM r WHERE gender = 'M' ORDER BY count DESC, id, name, state, year LIMIT 10)
UNION ALL
(SELECT 'top_state_1946', 1, state, sum(count) FROM r WHERE year = 1946 GROUP BY state
 ORDER BY sum(count) DESC, state LIMIT 1)
UNION ALL
SELECT 'girls_by_year', CAST(row_number() OVER (ORDER BY year) AS INTEGER), CAST(year AS VARCHAR), girls
FROM y WHERE girls IS NOT NULL
UNION ALL
SELECT 'mary_share_by_year', CAST(row_number() OVER (ORDER BY year) AS INTEGER), CAST(year AS VARCHAR),
       100.0e0 * COALESCE(mary, 0) / births FROM y
UNION ALL SELECT 'total_births', 1, NULL, sum(count) FROM r
UNION ALL SELECT 'distinct_names', 1, NULL, count(DISTINCT name) FROM r
"""

BIRTHS_BY_YEAR_SQL = """
SELECT year, CAST(sum(count) AS BIGINT) AS births FROM baby_names WHERE gender = 'F' GROUP BY year
"""

TOP_STATE_IN_YEAR_SQL = """
SELECT state, CAST(sum(count) AS BIGINT) AS births FROM baby_names WHERE year = 1946
GROUP BY state ORDER BY births DESC, state LIMIT 1
"""

AGE_BY_NAME_SQL = """
WITH born AS (
  SELECT name, gender, (SELECT max(data_year) FROM death_records) - year AS age, sum(count)::HUGEINT AS births
  FROM baby_names GROUP BY ALL
), died AS (SELECT sex, age, count(*) AS n FROM death_records WHERE age IS NOT NULL GROUP BY ALL),
reached AS (
  SELECT sex AS gender, b.age, sum(CASE WHEN d.age >= b.age THEN n ELSE 0 END) AS survivors, sum(n) AS deaths
  FROM died d, (SELECT DISTINCT age FROM born WHERE age >= 0) b GROUP BY ALL
), alive AS (SELECT *, births * survivors AS weight FROM born JOIN reached USING (gender, age)),
steps AS (SELECT *, sum(weight) OVER (PARTITION BY name, gender ORDER BY age) AS so_far,
                 sum(weight) OVER (PARTITION BY name, gender) AS total FROM alive)
SELECT name, gender, sum(births)::BIGINT AS births, sum(weight)::DOUBLE / max(deaths) AS living,
       min(age) FILTER (total > 0 AND 2 * so_far >= total) AS median_age
FROM steps GROUP BY ALL
"""
