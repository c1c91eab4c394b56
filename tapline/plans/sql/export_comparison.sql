-- uses: latest_taps
WITH older AS (
  SELECT * REPLACE (TRY_CAST(payAmount AS DOUBLE) AS payAmount) FROM taps_archive
  QUALIFY row_number() OVER (PARTITION BY transID) = 1
),
found AS (
  SELECT 'corridors' AS rule, 'taps' AS side, corridorID AS value FROM latest_taps
  UNION SELECT 'stops', 'taps', tapInStops FROM latest_taps
  UNION SELECT 'stops', 'taps', tapOutStops FROM latest_taps
  UNION SELECT 'banks', 'taps', lower(payCardBank) FROM latest_taps
  UNION SELECT 'corridors', 'archive', corridorID FROM older
  UNION SELECT 'stops', 'archive', tapInStops FROM older
  UNION SELECT 'stops', 'archive', tapOutStops FROM older
  UNION SELECT 'banks', 'archive', lower(payCardBank) FROM older
),
single AS (SELECT rule, min(side) AS side FROM found WHERE value IS NOT NULL GROUP BY rule, value HAVING count(*) = 1),
figures AS (
  SELECT rule, (SELECT count(*) FROM single s WHERE s.rule = r.rule AND side = 'taps')::DOUBLE AS taps_value,
    (SELECT count(*) FROM single s WHERE s.rule = r.rule AND side = 'archive')::DOUBLE AS archive_value
  FROM (VALUES ('corridors'), ('stops'), ('banks')) r(rule)
  UNION ALL SELECT 'shared_transactions', count(*), count(*) FROM latest_taps JOIN older USING (transID)
  UNION ALL SELECT 'transactions', (SELECT count(*) FROM latest_taps), (SELECT count(*) FROM older)
  UNION ALL SELECT 'mean_fare', (SELECT avg(payAmount) FROM latest_taps), (SELECT avg(payAmount) FROM older)
  UNION ALL SELECT 'missing_fares', (SELECT avg((payAmount IS NULL)::INT) FROM latest_taps), (SELECT avg((payAmount IS NULL)::INT) FROM older)
  UNION ALL SELECT 'missing_tap_outs', (SELECT avg((tapOutStops IS NULL)::INT) FROM latest_taps), (SELECT avg((tapOutStops IS NULL)::INT) FROM older)
)
SELECT rule, taps_value, archive_value, coalesce(CASE
    WHEN rule = 'transactions' THEN archive_value < taps_value
    WHEN rule = 'mean_fare' THEN abs(taps_value - archive_value) <= 0.1 * taps_value
    WHEN rule LIKE 'missing%' THEN abs(taps_value - archive_value) <= 0.05
    ELSE taps_value = 0 AND archive_value = 0 END, true) AS passed
FROM figures
