-- uses: clean_taps
SELECT * FROM (
  SELECT corridor_id, count(*) AS rows, count(tap_out_stop_id) / count(*) AS share
  FROM clean_taps GROUP BY corridor_id
) WHERE share < 0.9 OR share > 1
