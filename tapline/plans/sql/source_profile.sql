SELECT count(*) AS row_count, min(tapInTime) AS first_tap_in, max(tapInTime) AS last_tap_in FROM taps
