SELECT transID, loadedAt, tapInTime, newest_tap, epoch_us(newest_tap - tapInTime) / 3.6e9 AS behind_hours
FROM (
  SELECT *, max(tapInTime) OVER (ORDER BY loadedAt RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS newest_tap FROM taps
)
WHERE tapInTime < newest_tap - INTERVAL 24 HOUR
