SELECT tapInStopsName AS value, count(*) AS n FROM taps
WHERE tapInStopsName LIKE '%  %' OR tapInStopsName LIKE ' %' OR tapInStopsName LIKE '% '
GROUP BY tapInStopsName
