-- uses: trips
SELECT station_id, list(DISTINCT stop_id ORDER BY stop_id) AS stop_ids, count(transaction_id) AS boardings,
  count(DISTINCT card_id) AS unique_riders, count(DISTINCT corridor_id) AS corridors_served
FROM (
WITH RECURSIVE links AS (
  SELECT a.stop_id AS a, b.stop_id AS b FROM stops a JOIN stops b
    ON abs(a.lat - b.lat) < 0.002 AND (a.lat, a.lon) <> (0, 0) AND (b.lat, b.lon) <> (0, 0)
    AND 2 * 6371 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
      + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))) <= 0.15
), reach AS (
  SELECT stop_id AS a, stop_id AS b FROM stops
  UNION
  SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a
) SELECT a AS stop_id, min(b) AS station_id FROM reach GROUP BY a
) LEFT JOIN trips ON tap_in_stop_id = stop_id
GROUP BY station_id
