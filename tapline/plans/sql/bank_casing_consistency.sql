WITH d AS (SELECT DISTINCT payCardBank AS value FROM taps WHERE payCardBank IS NOT NULL)
SELECT value, lower(value) AS lowered FROM d
WHERE lower(value) IN (SELECT lower(value) FROM d GROUP BY lower(value) HAVING count(*) > 1)
