-- uses: corridor_stats
WITH v AS (SELECT CAST(completion_rate_pct AS DOUBLE) AS x FROM corridor_stats WHERE completion_rate_pct IS NOT NULL),
b AS (SELECT min(x) AS lo, (max(x) - min(x)) / 20.0 AS w FROM v),
binned AS (
  SELECT CAST(CASE WHEN w = 0 THEN 1 ELSE least(floor((x - lo) / w) + 1, 20) END AS INTEGER) AS bin, lo, w
  FROM v, b
)
SELECT bin, lo + (bin - 1) * w AS bin_start, lo + bin * w AS bin_end, count(*) AS corridors
FROM binned GROUP BY bin, lo, w
