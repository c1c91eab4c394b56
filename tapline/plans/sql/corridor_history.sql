-- uses: corridor_history
SELECT * FROM corridor_history
