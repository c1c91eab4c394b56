WITH s AS (SELECT DISTINCT corridor_id, corridor_name, fare_class, is_active, snapshot_date FROM corridor_snapshots),
flagged AS (
  SELECT *, CASE WHEN lag(snapshot_date) OVER w IS NULL
              OR corridor_name IS DISTINCT FROM lag(corridor_name) OVER w
              OR fare_class IS DISTINCT FROM lag(fare_class) OVER w
              OR is_active IS DISTINCT FROM lag(is_active) OVER w THEN 1 ELSE 0 END AS new_run
  FROM s WINDOW w AS (PARTITION BY corridor_id ORDER BY snapshot_date)
),
numbered AS (SELECT *, sum(new_run) OVER (PARTITION BY corridor_id ORDER BY snapshot_date) AS run FROM flagged),
runs AS (SELECT corridor_id, run, corridor_name, fare_class, is_active, min(snapshot_date) AS valid_from
         FROM numbered GROUP BY ALL)
SELECT corridor_id, corridor_name, fare_class, is_active, valid_from,
  lead(valid_from) OVER (PARTITION BY corridor_id ORDER BY valid_from) AS valid_to
FROM runs
