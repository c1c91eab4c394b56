SELECT rule, value, count(*) AS n FROM (
  SELECT 'trans_id_length' AS rule, transID AS value FROM taps WHERE length(transID) <> 13
  UNION ALL SELECT 'card_id_digits', payCardID FROM taps WHERE NOT regexp_full_match(payCardID, '[0-9]{16}')
  UNION ALL SELECT 'stop_id_format', tapInStops FROM taps WHERE NOT regexp_full_match(tapInStops, 'H[0-9]{5}')
) GROUP BY rule, value
