-- uses: corridor_stats
SELECT * FROM corridor_stats
