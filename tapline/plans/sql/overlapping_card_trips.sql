-- uses: clean_taps
SELECT transaction_id, card_id, tap_in_time, tap_out_time, next_tap_in,
  tap_in_time > tap_out_time AS is_inverted,
  tap_in_time = tap_out_time AS is_zero_length,
  coalesce(tap_out_time > next_tap_in, false) AS overlaps_next
FROM (
  SELECT *, lead(tap_in_time) OVER (PARTITION BY card_id ORDER BY tap_in_time, tap_out_time, transaction_id) AS next_tap_in
  FROM clean_taps WHERE tap_out_time IS NOT NULL
)
WHERE tap_in_time > tap_out_time OR tap_in_time = tap_out_time OR coalesce(tap_out_time > next_tap_in, false)
