-- uses: trips
WITH numbered AS (
  SELECT * REPLACE (
    CAST(TRY_CAST(payCardBirthDate AS DOUBLE) AS INTEGER) AS payCardBirthDate,
    CAST(TRY_CAST(direction AS DOUBLE) AS INTEGER) AS direction,
    TRY_CAST(payAmount AS DOUBLE) AS payAmount)
  FROM taps_archive WHERE corridorID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transID) = 1
)
SELECT 'taps' AS source, transaction_id, card_id, card_bank, card_sex, birth_year,
  CAST(year(tap_in_time) - birth_year AS INTEGER) AS age_years, corridor_id, corridor_name, direction,
  tap_in_stop_id, tap_in_time, tap_out_stop_id, tap_out_time, pay_amount, has_tap_out,
  trip_date, hour_of_day, day_of_week, duration_min, distance_km
FROM trips
UNION ALL
SELECT 'taps_archive', transID, payCardID, lower(payCardBank), payCardSex, payCardBirthDate,
  CAST(year(tapInTime) - payCardBirthDate AS INTEGER), corridorID, corridorName, direction,
  tapInStops, tapInTime, tapOutStops, tapOutTime, payAmount, tapOutStops IS NOT NULL,
  CAST(tapInTime AS DATE), hour(tapInTime), isodow(tapInTime),
  CASE WHEN tapOutStops IS NOT NULL THEN date_diff('minute', tapInTime, tapOutTime) END,
  CASE WHEN i.lat + i.lon + o.lat + o.lon IS NOT NULL THEN round(2 * 6371 * asin(least(1.0, sqrt(pow(sin(radians(o.lat - i.lat) / 2), 2)
    + cos(radians(i.lat)) * cos(radians(o.lat)) * pow(sin(radians(o.lon - i.lon) / 2), 2)))), 3) END
FROM numbered LEFT JOIN stops i ON tapInStops = i.stop_id LEFT JOIN stops o ON tapOutStops = o.stop_id
