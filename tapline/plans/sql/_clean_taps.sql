-- uses: latest_taps
SELECT
  transID AS transaction_id,
  payCardID AS card_id,
  lower(payCardBank) AS card_bank,
  payCardSex AS card_sex,
  CAST(payCardBirthDate AS INTEGER) AS birth_year,
  CAST(2023 - payCardBirthDate AS INTEGER) AS age_years,
  corridorID AS corridor_id,
  corridorName AS corridor_name,
  CAST(round(direction) AS INTEGER) AS direction,
  tapInStops AS tap_in_stop_id,
  tapInStopsName AS tap_in_stop_name,
  tapInStopsLat AS tap_in_lat,
  tapInStopsLon AS tap_in_lon,
  CAST(round(stopStartSeq) AS INTEGER) AS tap_in_seq,
  tapInTime AS tap_in_time,
  tapOutStops AS tap_out_stop_id,
  tapOutStopsName AS tap_out_stop_name,
  tapOutStopsLat AS tap_out_lat,
  tapOutStopsLon AS tap_out_lon,
  CAST(round(stopEndSeq) AS INTEGER) AS tap_out_seq,
  tapOutTime AS tap_out_time,
  payAmount AS pay_amount,
  tapOutStops IS NOT NULL AS has_tap_out
FROM latest_taps
WHERE corridorID IS NOT NULL
