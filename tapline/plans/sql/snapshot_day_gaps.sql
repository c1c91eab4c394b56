SELECT CAST(d AS DATE) AS missing_date
FROM (SELECT unnest(generate_series((SELECT min(snapshot_date) FROM corridor_snapshots),
                                    (SELECT max(snapshot_date) FROM corridor_snapshots) - 1, INTERVAL 1 DAY)) AS d)
WHERE CAST(d AS DATE) NOT IN (SELECT snapshot_date FROM corridor_snapshots WHERE snapshot_date IS NOT NULL)
