-- uses: clean_taps
SELECT DISTINCT card_bank AS value FROM clean_taps
WHERE card_bank IS NULL OR card_bank NOT IN ('dki', 'emoney', 'brizzi', 'bni', 'online', 'flazz')
