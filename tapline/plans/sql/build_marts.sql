-- uses: daily_ridership, corridor_stats, stop_performance, surge_analysis
SELECT 'daily_ridership' AS mart, count(*) AS row_count FROM daily_ridership
UNION ALL SELECT 'corridor_stats', count(*) FROM corridor_stats
UNION ALL SELECT 'stop_performance', count(*) FROM stop_performance
UNION ALL SELECT 'surge_analysis', count(*) FROM surge_analysis
