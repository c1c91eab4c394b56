-- uses: clean_taps
SELECT c.transaction_id, c.corridor_id,
  CASE WHEN c.corridor_name IS NULL THEN d.corridor_name ELSE c.corridor_name END AS corridor_name,
  c.corridor_name IS NULL AND d.corridor_id IS NOT NULL AS backfilled
FROM clean_taps c LEFT JOIN corridors d ON c.corridor_id = d.corridor_id
