WITH closes AS (
  -- Saturdays within three days of the end of December.
  SELECT CAST(s AS DATE) AS closed, CAST(year(s - INTERVAL 5 DAY) AS INTEGER) AS closing
  FROM (SELECT min(tapInTime) AS lo, max(tapInTime) AS hi FROM taps),
    generate_series(date_trunc('year', lo) - INTERVAL 2 YEAR, date_trunc('year', hi) + INTERVAL 3 YEAR, INTERVAL 1 DAY) AS g(s)
  WHERE dayofweek(s) = 6 AND (month(s) = 12 AND day(s) >= 28 OR month(s) = 1 AND day(s) <= 3)
),
years AS (SELECT lag(closed) OVER (ORDER BY closed) AS previous, closed, closing FROM closes),
days AS (
  SELECT CAST(s AS DATE) AS date_day, closing, date_diff('day', previous, CAST(s AS DATE)) - 1 AS n
  FROM years, generate_series(CAST(previous + 1 AS TIMESTAMP), CAST(closed AS TIMESTAMP), INTERVAL 1 DAY) AS g(s)
  WHERE closed >= (SELECT CAST(min(tapInTime) AS DATE) FROM taps) AND previous < (SELECT CAST(max(tapInTime) AS DATE) FROM taps)
),
weeks AS (SELECT *, n // 7 + 1 AS week, least(n // 91, 3) AS quarter, n // 7 + 1 - 13 * least(n // 91, 3) AS w FROM days)
SELECT date_day, CAST(closing - 1 AS INTEGER) AS fiscal_year_number,
  CAST(date_day - CAST(n % 7 AS INTEGER) AS DATE) AS week_start_date,
  CAST(date_day - CAST(n % 7 AS INTEGER) + 6 AS DATE) AS week_end_date,
  CAST(week AS INTEGER) AS fiscal_week_of_year,
  CAST(CASE WHEN w <= 4 THEN w WHEN w <= 9 THEN w - 4 ELSE w - 9 END AS INTEGER) AS fiscal_week_of_period,
  CAST(quarter * 3 + CASE WHEN w <= 4 THEN 1 WHEN w <= 9 THEN 2 ELSE 3 END AS INTEGER) AS fiscal_period_number,
  CAST(quarter + 1 AS INTEGER) AS fiscal_quarter_number,
  CAST(CASE WHEN w <= 4 THEN 1 WHEN w <= 9 THEN 2 ELSE 3 END AS INTEGER) AS fiscal_period_of_quarter
FROM weeks
