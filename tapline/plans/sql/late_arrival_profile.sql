SELECT load_date, count(*) AS rows,
  count_if(h < 0) AS rows_loaded_before_last_tap,
  count_if(h <= 2) AS rows_up_to_2h,
  count_if(h > 2 AND h <= 72) AS rows_2h_to_3d,
  count_if(h > 72 AND h <= 240) AS rows_3d_to_10d,
  count_if(h > 240) AS rows_over_10d,
  max(h) AS max_lateness_hours
FROM (
  SELECT CAST(loadedAt AS DATE) AS load_date,
    date_diff('second', coalesce(tapOutTime, tapInTime), loadedAt) / 3600.0 AS h
  FROM taps
) GROUP BY load_date
