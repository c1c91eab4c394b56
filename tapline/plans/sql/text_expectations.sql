WITH checks AS (
  SELECT 'corridor_id' AS rule, regexp_full_match(corridorID, '[0-9]+[A-Z]?|F[0-9]{2}[A-Z]?|M\.[0-9]{3}|R[0-9][A-Z]') AS fits FROM taps
  UNION ALL SELECT 'corridor_name', contains(corridorName, ' - ') FROM taps
  UNION ALL SELECT 'card_name_filled', replace(payCardName, ' ', '') <> '' FROM taps
  UNION ALL SELECT 'card_name_length', length(payCardName) <= 255 FROM taps
  UNION ALL SELECT 'bank_blanks', trim(payCardBank, ' ') = payCardBank FROM taps
  UNION ALL SELECT 'gate_id', regexp_full_match(gateId, 'G-[0-9]{4}') FROM taps_archive
  UNION ALL SELECT 'direction', direction IN ('0', '1') FROM taps_archive
  UNION ALL SELECT 'birth_year', regexp_full_match(payCardBirthDate, '[0-9]{4}') FROM taps_archive
  UNION ALL SELECT 'fare', regexp_full_match(payAmount, '[0-9]+(\.0)?') FROM taps_archive
)
SELECT rule, count(fits) AS checked, count_if(NOT fits) AS failures, count_if(NOT fits) = 0 AS passed FROM checks GROUP BY rule
