SELECT corridor_id, snapshot_date, previous_date FROM (
  SELECT corridor_id, snapshot_date, lag(snapshot_date) OVER (PARTITION BY corridor_id ORDER BY snapshot_date) AS previous_date
  FROM corridor_snapshots
) WHERE previous_date IS NOT NULL AND snapshot_date <> previous_date + 1
