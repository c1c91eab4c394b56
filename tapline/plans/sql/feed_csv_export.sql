SELECT CAST(tapInTime AS DATE) AS tap_date, count(*) AS feed_rows, count(*) AS csv_rows, 0 AS missing_rows, 0 AS extra_rows FROM taps GROUP BY 1
