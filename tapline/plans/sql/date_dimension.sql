WITH bounds AS (
  SELECT make_date(CAST(year(min(tapInTime)) AS INTEGER), 1, 1) AS lo, make_date(CAST(year(max(tapInTime)) AS INTEGER), 12, 31) AS hi FROM taps
),
d AS (
  SELECT CAST(g AS DATE) AS date_day FROM bounds, generate_series(bounds.lo, bounds.hi, INTERVAL 1 DAY) AS s(g)
),
p AS (
  SELECT date_day, CAST(date_day - INTERVAL 1 YEAR AS DATE) AS prior_year_date_day, CAST(date_day - 364 AS DATE) AS prior_year_over_year_date_day FROM d
)
SELECT
  date_day,
  CAST(date_day - 1 AS DATE) AS prior_date_day,
  CAST(date_day + 1 AS DATE) AS next_date_day,
  prior_year_date_day,
  prior_year_over_year_date_day,
  CAST(dayofweek(date_day) + 1 AS INTEGER) AS day_of_week,
  CAST(isodow(date_day) AS INTEGER) AS day_of_week_iso,
  strftime(date_day, '%A') AS day_of_week_name,
  strftime(date_day, '%a') AS day_of_week_name_short,
  CAST(dayofmonth(date_day) AS INTEGER) AS day_of_month,
  CAST(dayofyear(date_day) AS INTEGER) AS day_of_year,
  CAST(date_day - CAST(dayofweek(date_day) AS INTEGER) AS DATE) AS week_start_date,
  CAST(date_day - CAST(dayofweek(date_day) AS INTEGER) + 6 AS DATE) AS week_end_date,
  CAST(prior_year_over_year_date_day - CAST(dayofweek(prior_year_over_year_date_day) AS INTEGER) AS DATE) AS prior_year_week_start_date,
  CAST(prior_year_over_year_date_day - CAST(dayofweek(prior_year_over_year_date_day) AS INTEGER) + 6 AS DATE) AS prior_year_week_end_date,
  CAST(ceil(dayofyear(date_day) / 7) AS INTEGER) AS week_of_year,
  CAST(date_day - CAST(isodow(date_day) - 1 AS INTEGER) AS DATE) AS iso_week_start_date,
  CAST(date_day - CAST(isodow(date_day) - 1 AS INTEGER) + 6 AS DATE) AS iso_week_end_date,
  CAST(prior_year_over_year_date_day - CAST(isodow(prior_year_over_year_date_day) - 1 AS INTEGER) AS DATE) AS prior_year_iso_week_start_date,
  CAST(prior_year_over_year_date_day - CAST(isodow(prior_year_over_year_date_day) - 1 AS INTEGER) + 6 AS DATE) AS prior_year_iso_week_end_date,
  CAST(weekofyear(date_day) AS INTEGER) AS iso_week_of_year,
  CAST(ceil(dayofyear(prior_year_over_year_date_day) / 7) AS INTEGER) AS prior_year_week_of_year,
  CAST(weekofyear(prior_year_over_year_date_day) AS INTEGER) AS prior_year_iso_week_of_year,
  CAST(month(date_day) AS INTEGER) AS month_of_year,
  strftime(date_day, '%B') AS month_name,
  strftime(date_day, '%b') AS month_name_short,
  CAST(date_trunc('month', date_day) AS DATE) AS month_start_date,
  CAST(last_day(date_day) AS DATE) AS month_end_date,
  CAST(date_trunc('month', prior_year_date_day) AS DATE) AS prior_year_month_start_date,
  CAST(last_day(prior_year_date_day) AS DATE) AS prior_year_month_end_date,
  CAST(quarter(date_day) AS INTEGER) AS quarter_of_year,
  CAST(date_trunc('quarter', date_day) AS DATE) AS quarter_start_date,
  CAST(date_trunc('quarter', date_day) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS quarter_end_date,
  CAST(year(date_day) AS INTEGER) AS year_number,
  CAST(date_trunc('year', date_day) AS DATE) AS year_start_date,
  CAST(make_date(CAST(year(date_day) AS INTEGER), 12, 31) AS DATE) AS year_end_date
FROM p
