-- uses: trips
SELECT stop_id, stop_name, lat, lon, total_boardings, total_revenue, unique_riders, corridors_served,
  round(v, 2) AS volume_score,
  round(r, 2) AS revenue_score,
  round(0.5 * v + 0.5 * r, 2) AS performance_score
FROM (
  SELECT s.*,
    100.0 * (total_boardings - min_b) / nullif(max_b - min_b, 0) AS v,
    100.0 * (coalesce(total_revenue, 0) - min_r) / nullif(max_r - min_r, 0) AS r
  FROM (
    SELECT tap_in_stop_id AS stop_id, tap_in_stop_name AS stop_name, tap_in_lat AS lat, tap_in_lon AS lon,
      count(*) AS total_boardings, sum(pay_amount) AS total_revenue,
      count(DISTINCT card_id) AS unique_riders, count(DISTINCT corridor_id) AS corridors_served
    FROM trips WHERE tap_in_stop_id IS NOT NULL
    GROUP BY tap_in_stop_id, tap_in_stop_name, tap_in_lat, tap_in_lon
  ) s,
  (SELECT min(total_boardings) AS min_b, max(total_boardings) AS max_b,
          min(total_revenue) AS min_r, max(total_revenue) AS max_r
   FROM (SELECT count(*) AS total_boardings, sum(pay_amount) AS total_revenue
         FROM trips WHERE tap_in_stop_id IS NOT NULL
         GROUP BY tap_in_stop_id, tap_in_stop_name, tap_in_lat, tap_in_lon)) b
)
