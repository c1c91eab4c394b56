-- uses: surge_analysis
SELECT DISTINCT corridor_id FROM surge_analysis ORDER BY corridor_id
