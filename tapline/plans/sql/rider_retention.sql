-- uses: clean_taps
WITH now AS (SELECT DISTINCT card_id, corridor_id FROM clean_taps),
before AS (SELECT DISTINCT payCardID AS card_id, corridorID AS corridor_id FROM taps_archive WHERE corridorID IS NOT NULL),
corridor_ids AS (SELECT corridor_id FROM now UNION SELECT corridor_id FROM before),
gained AS (
  SELECT corridor_id, count(*) AS current_riders,
    count_if((card_id, corridor_id) IN (SELECT (card_id, corridor_id) FROM before)) AS retained,
    count_if(card_id NOT IN (SELECT card_id FROM before)) AS new_riders
  FROM now GROUP BY 1
),
kept AS (
  SELECT corridor_id, count(*) AS earlier_riders,
    count_if((card_id, corridor_id) IN (SELECT (card_id, corridor_id) FROM now)) AS stayed,
    count_if(card_id NOT IN (SELECT card_id FROM now)) AS lost_riders
  FROM before GROUP BY 1
)
SELECT corridor_id, coalesce(current_riders, 0) AS current_riders, coalesce(earlier_riders, 0) AS earlier_riders,
  coalesce(retained, 0) AS retained, coalesce(current_riders - retained - new_riders, 0) AS switched_in,
  coalesce(new_riders, 0) AS new_riders, coalesce(earlier_riders - stayed - lost_riders, 0) AS switched_out,
  coalesce(lost_riders, 0) AS lost_riders
FROM corridor_ids LEFT JOIN gained USING (corridor_id) LEFT JOIN kept USING (corridor_id)
