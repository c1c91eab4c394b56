-- uses: clean_taps
WITH served AS (
  SELECT corridorID AS corridor_id, tapInStops AS stop_id FROM taps_archive
  UNION
  SELECT corridorID, tapOutStops FROM taps_archive
)
SELECT t.transaction_id, t.corridor_id, t.tap_in_stop_id,
  count(*) OVER (PARTITION BY t.corridor_id, t.tap_in_stop_id) AS pair_taps,
  (SELECT count(s.corridor_id) FROM served s WHERE s.stop_id = t.tap_in_stop_id) AS known_corridors
FROM clean_taps t
WHERE t.tap_in_stop_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM served s WHERE s.corridor_id = t.corridor_id AND s.stop_id = t.tap_in_stop_id)
