SELECT corridorID AS corridor_id, max(loadedAt) AS latest_loaded_at FROM taps
WHERE corridorID IS NOT NULL AND loadedAt <= TIMESTAMP '2023-05-01 00:00:00'
GROUP BY corridorID HAVING max(loadedAt) < TIMESTAMP '2023-04-30 00:00:00'
