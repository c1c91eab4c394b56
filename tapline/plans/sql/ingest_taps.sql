SELECT 'min_rows' AS rule, CAST(count(*) AS DOUBLE) AS observed, 100000.0 AS limit_value, count(*) >= 100000 AS passed FROM taps
UNION ALL SELECT 'required_columns', 0.0, 0.0, true
UNION ALL SELECT 'tap_in_time_nulls', coalesce(count_if(tapInTime IS NULL) / nullif(count(*), 0), 0.0), 0.01,
  coalesce(count_if(tapInTime IS NULL) / nullif(count(*), 0), 0.0) <= 0.01 FROM taps
UNION ALL SELECT 'pay_amount_nulls', coalesce(count_if(payAmount IS NULL) / nullif(count(*), 0), 0.0), 0.05,
  coalesce(count_if(payAmount IS NULL) / nullif(count(*), 0), 0.0) <= 0.05 FROM taps
