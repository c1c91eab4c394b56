SELECT max(loadedAt) AS latest_loaded_at,
  max(loadedAt) IS NULL OR max(loadedAt) < TIMESTAMP '2023-04-30 00:00:00' AS stale
FROM taps WHERE loadedAt <= TIMESTAMP '2023-05-01 00:00:00'
