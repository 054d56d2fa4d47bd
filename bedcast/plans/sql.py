"""SQL fragments shared by the reference SQL of the jobs (DuckDB dialect).

The reference SQL states, in plain SQL over the input tables registered as views, what a job
returns; the tests run it in DuckDB and compare it with the Spark job.
"""

# Extract lines with the occupancy date parsed: trimmed yyyy-MM-dd with optional T00:00:00,
# or M/d/yyyy; impossible days give NULL.
LINES_CTE = r"""
raw_lines AS (
  SELECT *, regexp_replace(occupancy_date, '^\s+|\s+$', '', 'g') AS d_txt FROM occupancy_extracts
),
parsed_lines AS (
  SELECT * EXCLUDE (d_txt), CAST(CASE
      WHEN regexp_matches(d_txt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}(T00:00:00)?$')
        THEN try_strptime(substr(d_txt, 1, 10), '%Y-%m-%d')
      WHEN regexp_matches(d_txt, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
        THEN try_strptime(d_txt, '%m/%d/%Y')
    END AS DATE) AS date
  FROM raw_lines
),
lines AS (SELECT * FROM parsed_lines WHERE date IS NOT NULL)
"""

# Baseline forecast and series statistics per line.
SCORED_CTE = r"""
scored0 AS (
  SELECT *,
    avg(occupancy) OVER (PARTITION BY shelter_name, program_name ORDER BY date, source_file, row_id
                         ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS forecast,
    date >= DATE '2019-01-01' AS is_test,
    occupancy - lag(occupancy) OVER (PARTITION BY shelter_name, program_name
                                     ORDER BY date, source_file, row_id) AS influx
  FROM lines
),
series_stats AS (
  SELECT shelter_name, program_name,
    count_if(NOT is_test) >= 10 AND count_if(is_test) >= 5 AS eligible,
    first(capacity ORDER BY date, source_file, row_id) FILTER (WHERE is_test) AS ref_capacity,
    avg(occupancy) AS s_mean, max(occupancy) AS s_max, stddev_samp(occupancy) AS s_std,
    avg(influx) AS s_influx_mean, max(influx) AS s_influx_max
  FROM scored0 GROUP BY shelter_name, program_name
),
scored AS (
  SELECT s.*, t.eligible, t.ref_capacity, t.s_mean, t.s_max, t.s_std, t.s_influx_mean, t.s_influx_max
  FROM scored0 s JOIN series_stats t USING (shelter_name, program_name)
)
"""

RECS_CTE = r"""
recs AS (
  SELECT *, CAST(floor(forecast - ref_capacity) AS BIGINT) AS excess
  FROM scored WHERE eligible AND is_test AND forecast > ref_capacity
),
graded AS (
  SELECT shelter_name, program_name, date,
    CAST(trunc(forecast) AS BIGINT) AS predicted_occupancy,
    ref_capacity AS capacity, excess,
    CASE WHEN excess <= 2 THEN 'LOW' WHEN excess <= 5 THEN 'MEDIUM' ELSE 'HIGH' END AS severity,
    round_even(s_mean * 10, 0) / 10 AS avg_occupancy,
    s_max AS max_occupancy,
    round_even(s_std * 10, 0) / 10 AS occupancy_volatility,
    round_even(s_influx_mean * 10, 0) / 10 AS avg_daily_influx,
    s_influx_max AS max_daily_influx,
    round_even((CASE WHEN s_mean > 0 THEN s_max / s_mean ELSE 1.0 END) * 100, 0) / 100 AS seasonal_peak_factor,
    CASE WHEN ref_capacity <> 0 THEN round_even(forecast * 100.0 / ref_capacity * 10, 0) / 10 END
      AS capacity_utilization_rate,
    CASE WHEN ref_capacity <> 0 THEN round_even(excess * 100.0 / ref_capacity * 10, 0) / 10 END
      AS excess_percentage,
    forecast, s_mean, s_max, s_std, row_id, source_file, shelter_address, shelter_postal_code
  FROM recs
)
"""

# The master table: kept lines with ratio, lags 1 and 7 and the seven-row rolling mean per series.
MASTER_CTE = r"""
master AS (
  SELECT row_id, source_file, date, CAST(year(date) AS INTEGER) AS year, organization_name, shelter_name,
    shelter_address, shelter_city, shelter_province, shelter_postal_code, facility_name, program_name, sector,
    occupancy, capacity,
    CASE WHEN capacity IS NULL OR occupancy IS NULL OR capacity = 0 THEN 0.0
         ELSE occupancy::DOUBLE / capacity END AS occupancy_ratio,
    coalesce(lag(occupancy, 1) OVER w, 0) AS occupancy_lag_1,
    coalesce(lag(occupancy, 7) OVER w, 0) AS occupancy_lag_7,
    avg(occupancy) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS occupancy_rolling_7
  FROM lines
  WINDOW w AS (PARTITION BY shelter_name, program_name ORDER BY date, source_file, row_id)
)
"""
