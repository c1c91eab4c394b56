-- uses: clean_taps
SELECT transaction_id, e AS tap_in_epoch, make_timestamp(e * 1000000) AS tap_in_from_epoch FROM (
  SELECT transaction_id, CAST(floor(epoch_us(tap_in_time) / 1000000) AS BIGINT) AS e FROM clean_taps
)
