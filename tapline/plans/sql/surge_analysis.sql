-- uses: surge_analysis
SELECT * FROM surge_analysis
