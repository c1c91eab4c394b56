-- uses: trips
SELECT *, free_trips / trips AS free_share FROM (
  SELECT card_id, count(*) AS trips,
    count(*) FILTER (WHERE pay_amount = 0) AS free_trips,
    count(*) FILTER (WHERE pay_amount = 3500) AS flat_fare_trips,
    count(*) FILTER (WHERE pay_amount = 20000) AS premium_trips,
    count(*) FILTER (WHERE pay_amount IS NOT NULL AND pay_amount NOT IN (0, 3500, 20000)) AS other_fare_trips,
    count(*) FILTER (WHERE pay_amount IS NULL) AS unknown_fare_trips,
    sum(pay_amount) AS total_spent
  FROM trips GROUP BY card_id
)
