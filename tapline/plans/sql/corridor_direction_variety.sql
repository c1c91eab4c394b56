-- uses: clean_taps
SELECT corridor_id, min(direction) AS direction, count(*) AS rows
FROM clean_taps GROUP BY corridor_id HAVING count(DISTINCT direction) = 1
