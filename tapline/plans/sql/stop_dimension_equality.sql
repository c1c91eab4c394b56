WITH a AS (SELECT DISTINCT stop_id, stop_name, lat, lon FROM stops),
b AS (
  SELECT DISTINCT stop_id, stop_name, lat, lon FROM (
    SELECT tapInStops AS stop_id, tapInStopsName AS stop_name, tapInStopsLat AS lat, tapInStopsLon AS lon,
      row_number() OVER (PARTITION BY tapInStops ORDER BY transID, tapInStopsName, tapInStopsLat, tapInStopsLon) AS rn
    FROM taps
    WHERE tapInStops IS NOT NULL AND tapInStopsName IS NOT NULL AND tapInStopsLat IS NOT NULL AND tapInStopsLon IS NOT NULL
  ) WHERE rn = 1
)
SELECT 'a_minus_b' AS which_diff, * FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT 'b_minus_a', * FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
