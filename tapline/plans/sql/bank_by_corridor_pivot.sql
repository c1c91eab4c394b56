-- uses: clean_taps
SELECT corridor_id,
  CAST(sum(CASE WHEN card_bank = 'dki' THEN 1 ELSE 0 END) AS BIGINT) AS dki,
  CAST(sum(CASE WHEN card_bank = 'emoney' THEN 1 ELSE 0 END) AS BIGINT) AS emoney,
  CAST(sum(CASE WHEN card_bank = 'brizzi' THEN 1 ELSE 0 END) AS BIGINT) AS brizzi,
  CAST(sum(CASE WHEN card_bank = 'bni' THEN 1 ELSE 0 END) AS BIGINT) AS bni,
  CAST(sum(CASE WHEN card_bank = 'online' THEN 1 ELSE 0 END) AS BIGINT) AS online,
  CAST(sum(CASE WHEN card_bank = 'flazz' THEN 1 ELSE 0 END) AS BIGINT) AS flazz
FROM clean_taps GROUP BY corridor_id
