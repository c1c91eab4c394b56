SELECT * EXCLUDE (pos, rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY transID ORDER BY loadedAt DESC, pos DESC) AS rn
  FROM (SELECT *, row_number() OVER () AS pos FROM taps)
) WHERE rn = 1
