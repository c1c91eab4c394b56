-- uses: clean_taps
SELECT card_id, tap_in_time, count(*) AS n_records FROM clean_taps
WHERE card_id IS NOT NULL OR tap_in_time IS NOT NULL
GROUP BY card_id, tap_in_time HAVING count(*) > 1
