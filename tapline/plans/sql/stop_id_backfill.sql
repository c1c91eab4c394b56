-- uses: clean_taps
WITH names AS (
  SELECT stop_name, min(stop_id) AS stop_id FROM stops GROUP BY stop_name HAVING count(DISTINCT stop_id) = 1
)
SELECT c.transaction_id, c.tap_in_stop_name, n.stop_id, n.stop_id IS NOT NULL AS backfilled
FROM clean_taps c LEFT JOIN names n ON c.tap_in_stop_name = n.stop_name
WHERE c.tap_in_stop_id IS NULL
