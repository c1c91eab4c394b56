-- uses: stop_performance
WITH v AS (SELECT CAST(performance_score AS DOUBLE) AS x FROM stop_performance WHERE performance_score IS NOT NULL),
b AS (SELECT min(x) AS lo, (max(x) - min(x)) / 25.0 AS w FROM v),
binned AS (
  SELECT CAST(CASE WHEN w = 0 THEN 1 ELSE least(floor((x - lo) / w) + 1, 25) END AS INTEGER) AS bin, lo, w
  FROM v, b
)
SELECT bin, lo + (bin - 1) * w AS bin_start, lo + bin * w AS bin_end, count(*) AS stops
FROM binned GROUP BY bin, lo, w
