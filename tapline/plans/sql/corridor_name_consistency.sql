-- uses: clean_taps
SELECT c.transaction_id, c.corridor_id, c.corridor_name, d.corridor_name AS current_name
FROM clean_taps c JOIN corridors d ON c.corridor_id = d.corridor_id
WHERE c.corridor_name <> d.corridor_name
