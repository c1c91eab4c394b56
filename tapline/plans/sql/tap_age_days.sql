-- uses: clean_taps
SELECT transaction_id, CAST(date_diff('day', tap_in_time, TIMESTAMP '2023-05-01 00:00:00') AS BIGINT) AS days_since
FROM clean_taps
