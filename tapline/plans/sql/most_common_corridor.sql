-- uses: clean_taps
SELECT value, n FROM (
  SELECT corridor_id AS value, count(*) AS n FROM clean_taps WHERE corridor_id IS NOT NULL
  GROUP BY corridor_id ORDER BY n DESC, value LIMIT 1 OFFSET 0
) WHERE value NOT IN ('1')
