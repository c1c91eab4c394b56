-- uses: corridor_stats, stop_performance
SELECT 'negative_revenue' AS "check", corridor_id AS id, total_revenue AS value
FROM corridor_stats WHERE total_revenue < 0
UNION ALL
SELECT 'score_out_of_range', stop_id, performance_score
FROM stop_performance WHERE performance_score < 0 OR performance_score > 100
