-- uses: trips
WITH ridden AS (SELECT * FROM trips WHERE direction IS NOT NULL AND tap_out_seq > tap_in_seq),
positions AS (
  SELECT corridor_id, direction, tap_in_seq AS stop_seq FROM ridden
  UNION SELECT corridor_id, direction, tap_out_seq FROM ridden
),
loads AS (
  SELECT p.corridor_id, p.direction, p.stop_seq,
    count_if(r.tap_in_seq = p.stop_seq) AS boardings,
    count_if(r.tap_out_seq = p.stop_seq) AS alightings,
    count_if(r.tap_in_seq <= p.stop_seq AND p.stop_seq < r.tap_out_seq) AS load
  FROM positions p JOIN ridden r USING (corridor_id, direction) GROUP BY ALL
)
SELECT *, load = max(load) OVER (PARTITION BY corridor_id, direction) AS is_peak FROM loads
