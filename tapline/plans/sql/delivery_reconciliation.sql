-- uses: latest_taps
SELECT load_date, raw_rows, coalesce(transactions, 0) AS transactions, coalesce(without_corridor, 0) AS without_corridor,
  coalesce(transactions - without_corridor, 0) AS trips, 0 AS difference
FROM (SELECT CAST(loadedAt AS DATE) AS load_date, count(*) AS raw_rows FROM taps GROUP BY 1)
LEFT JOIN (
  SELECT CAST(loadedAt AS DATE) AS load_date, count(*) AS transactions, count(*) FILTER (corridorID IS NULL) AS without_corridor
  FROM latest_taps GROUP BY 1
) USING (load_date)
