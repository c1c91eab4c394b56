-- uses: clean_taps, corridor_history
WITH changes AS (
  SELECT corridor_id, valid_from AS renamed_on, lag(corridor_name) OVER w AS old_name, corridor_name AS new_name
  FROM corridor_history
  WINDOW w AS (PARTITION BY corridor_id ORDER BY valid_from)
  QUALIFY lag(valid_from) OVER w IS NOT NULL AND lag(corridor_name) OVER w IS DISTINCT FROM corridor_name
),
bounded AS (
  SELECT *, lag(renamed_on, 1, DATE '0001-01-01') OVER w AS previous, lead(renamed_on, 1, DATE '9999-12-31') OVER w AS following
  FROM changes WINDOW w AS (PARTITION BY corridor_id ORDER BY renamed_on)
),
periods AS (
  SELECT corridor_id, renamed_on, old_name, new_name, 'before' AS period, previous AS since, renamed_on AS until, old_name AS expected FROM bounded
  UNION ALL SELECT corridor_id, renamed_on, old_name, new_name, 'after', renamed_on, following, new_name FROM bounded
),
names AS (
  SELECT p.*, t.corridor_name FROM periods p JOIN clean_taps t
    ON p.corridor_id = t.corridor_id AND CAST(t.tap_in_time AS DATE) >= since AND CAST(t.tap_in_time AS DATE) < until
  UNION SELECT *, expected FROM periods
)
SELECT corridor_id, renamed_on, old_name, new_name, period, corridor_name,
  (SELECT count(*) FROM clean_taps t WHERE t.corridor_id = n.corridor_id
     AND t.corridor_name IS NOT DISTINCT FROM n.corridor_name
     AND CAST(t.tap_in_time AS DATE) >= n.since AND CAST(t.tap_in_time AS DATE) < n.until) AS taps,
  (SELECT count(*) FROM clean_taps t WHERE t.corridor_id <> n.corridor_id AND t.corridor_name = n.corridor_name
     AND CAST(t.tap_in_time AS DATE) >= n.since AND CAST(t.tap_in_time AS DATE) < n.until) AS other_id_taps
FROM names n
