-- uses: trips
SELECT *, CASE WHEN total_km <> 0 THEN revenue / total_km END AS revenue_per_km FROM (
  SELECT corridor_id,
    NOT coalesce(bool_or(pay_amount > 0), false) AS is_free,
    count(*) FILTER (pay_amount IS NOT NULL AND distance_km IS NOT NULL) AS measured_trips,
    coalesce(sum(distance_km) FILTER (pay_amount IS NOT NULL), 0) AS total_km,
    coalesce(sum(pay_amount) FILTER (distance_km IS NOT NULL), 0) AS revenue
  FROM trips GROUP BY corridor_id
)
