SELECT CAST(row_number() OVER (ORDER BY n DESC, value ASC NULLS FIRST) AS INTEGER) AS rank, value, n
FROM (SELECT corridorID AS value, count(*) AS n FROM taps GROUP BY corridorID)
ORDER BY n DESC, value ASC NULLS FIRST LIMIT 20
