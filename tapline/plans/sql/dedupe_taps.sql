-- uses: latest_taps
SELECT * FROM latest_taps
