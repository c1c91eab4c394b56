-- uses: clean_taps
SELECT * FROM clean_taps
