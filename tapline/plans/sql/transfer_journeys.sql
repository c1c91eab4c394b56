-- uses: trips
WITH r AS (
  SELECT card_id, transaction_id, tap_in_time, tap_out_time, tap_in_stop_id, tap_out_stop_id, corridor_id, pay_amount,
    lag(tap_out_time) OVER (PARTITION BY card_id ORDER BY tap_in_time, transaction_id) AS prev_out
  FROM trips
),
f AS (
  SELECT *, CASE WHEN prev_out IS NOT NULL AND tap_in_time >= prev_out AND tap_in_time <= prev_out + INTERVAL 60 MINUTE
                 THEN NULL ELSE transaction_id END AS start_id
  FROM r
),
j AS (
  SELECT *, last_value(start_id IGNORE NULLS) OVER (
    PARTITION BY card_id ORDER BY tap_in_time, transaction_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
  ) AS journey_id
  FROM f
)
SELECT card_id, journey_id,
  CAST(min(tap_in_time) AS DATE) AS journey_date,
  min(tap_in_time) AS start_time,
  first(tap_out_time ORDER BY tap_in_time DESC, transaction_id DESC) AS end_time,
  count(*) AS legs,
  count(*) - 1 AS transfers,
  first(tap_in_stop_id ORDER BY tap_in_time, transaction_id) AS first_stop_id,
  first(tap_out_stop_id ORDER BY tap_in_time DESC, transaction_id DESC) AS last_stop_id,
  count(DISTINCT corridor_id) AS corridors,
  sum(pay_amount) AS total_fare
FROM j GROUP BY card_id, journey_id
