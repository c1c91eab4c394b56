WITH versions AS (
  SELECT 'first' AS version, *, row_number() OVER () AS pos FROM taps WHERE loadedAt < TIMESTAMP '2023-05-01 00:00:00'
  UNION ALL SELECT 'final', *, row_number() OVER () FROM taps
),
latest AS (
  SELECT * FROM versions
  QUALIFY row_number() OVER (PARTITION BY version, transID ORDER BY loadedAt DESC, pos DESC) = 1
),
daily AS (
  SELECT version, CAST(tapInTime AS DATE) AS trip_date, corridorID AS corridor_id, count(*) AS trips,
    count(tapOutStops) AS complete_trips, count(DISTINCT payCardID) AS riders, round(sum(payAmount), 2) AS revenue
  FROM latest WHERE corridorID IS NOT NULL GROUP BY ALL
)
SELECT coalesce(a.trip_date, b.trip_date) AS trip_date, coalesce(a.corridor_id, b.corridor_id) AS corridor_id,
  CASE WHEN a.trips IS NULL THEN 'added' WHEN b.trips IS NULL THEN 'removed' ELSE 'changed' END AS status,
  a.trips AS first_trips, b.trips AS final_trips,
  a.complete_trips AS first_complete_trips, b.complete_trips AS final_complete_trips,
  a.riders AS first_riders, b.riders AS final_riders, a.revenue AS first_revenue, b.revenue AS final_revenue
FROM (SELECT * FROM daily WHERE version = 'first') a
FULL JOIN (SELECT * FROM daily WHERE version = 'final') b ON a.trip_date = b.trip_date AND a.corridor_id = b.corridor_id
WHERE (a.trips, a.complete_trips, a.riders, a.revenue) IS DISTINCT FROM (b.trips, b.complete_trips, b.riders, b.revenue)
