-- uses: trips
WITH legs AS (
  SELECT card_id, corridor_id AS from_corridor_id, lead(corridor_id) OVER card AS to_corridor_id,
    epoch_us(lead(tap_in_time) OVER card) - epoch_us(tap_out_time) AS gap
  FROM trips WINDOW card AS (PARTITION BY card_id ORDER BY tap_in_time, transaction_id)
)
SELECT from_corridor_id, to_corridor_id, count(*) AS changes, count(DISTINCT card_id) AS unique_riders,
  avg(gap) / 60e6 AS avg_gap_min,
  count(*) / sum(count(*)) OVER (PARTITION BY from_corridor_id) AS flow_share
FROM legs WHERE gap BETWEEN 0 AND 3600000000 GROUP BY 1, 2
