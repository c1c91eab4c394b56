-- uses: trips
SELECT trip_date, stop_id, boardings, alightings, boardings - alightings AS net_flow FROM (
  SELECT trip_date, stop_id, CAST(sum(b) AS BIGINT) AS boardings, CAST(sum(a) AS BIGINT) AS alightings FROM (
    SELECT trip_date, tap_in_stop_id AS stop_id, 1 AS b, 0 AS a FROM trips WHERE tap_in_stop_id IS NOT NULL
    UNION ALL
    SELECT trip_date, tap_out_stop_id, 0, 1 FROM trips WHERE has_tap_out AND tap_out_stop_id IS NOT NULL
  ) GROUP BY trip_date, stop_id
)
