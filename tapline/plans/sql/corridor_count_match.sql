-- uses: clean_taps
SELECT t.n AS taps_corridors, d.n AS dimension_corridors, t.n = d.n AS passed
FROM (SELECT count(DISTINCT corridor_id) AS n FROM clean_taps) t,
     (SELECT count(DISTINCT corridor_id) AS n FROM corridors) d
