-- uses: clean_taps
WITH counts AS (
  SELECT 'not_null_transaction_id' AS rule, 'error' AS severity, count_if(transaction_id IS NULL) AS failures FROM clean_taps
  UNION ALL SELECT 'not_null_card_bank', 'error', count_if(card_bank IS NULL) FROM clean_taps
  UNION ALL SELECT 'not_null_card_sex', 'error', count_if(card_sex IS NULL) FROM clean_taps
  UNION ALL SELECT 'not_null_birth_year', 'error', count_if(birth_year IS NULL) FROM clean_taps
  UNION ALL SELECT 'not_null_age_years', 'error', count_if(age_years IS NULL) FROM clean_taps
  UNION ALL SELECT 'not_null_corridor_id', 'error', count_if(corridor_id IS NULL) FROM clean_taps
  UNION ALL SELECT 'not_null_direction', 'error', count_if(direction IS NULL) FROM clean_taps
  UNION ALL SELECT 'not_null_tap_in_stop_id', 'warn', count_if(tap_in_stop_id IS NULL) FROM clean_taps
  UNION ALL SELECT 'not_null_tap_in_time', 'error', count_if(tap_in_time IS NULL) FROM clean_taps
  UNION ALL SELECT 'not_null_has_tap_out', 'error', count_if(has_tap_out IS NULL) FROM clean_taps
  UNION ALL SELECT 'unique_transaction_id', 'error',
    (SELECT count(*) FROM (SELECT transaction_id FROM clean_taps WHERE transaction_id IS NOT NULL
                           GROUP BY transaction_id HAVING count(*) > 1))
  UNION ALL SELECT 'accepted_values_card_bank', 'error',
    count_if(card_bank IS NOT NULL AND card_bank NOT IN ('dki', 'emoney', 'brizzi', 'bni', 'online', 'flazz')) FROM clean_taps
  UNION ALL SELECT 'accepted_values_card_sex', 'error', count_if(card_sex IS NOT NULL AND card_sex NOT IN ('F', 'M')) FROM clean_taps
  UNION ALL SELECT 'accepted_values_direction', 'error', count_if(direction IS NOT NULL AND direction NOT IN (0, 1)) FROM clean_taps
  UNION ALL SELECT 'range_birth_year', 'error', count_if(birth_year < 1920 OR birth_year > 2020) FROM clean_taps
  UNION ALL SELECT 'range_age_years', 'error', count_if(age_years < 3 OR age_years > 103) FROM clean_taps
  UNION ALL SELECT 'range_pay_amount', 'error', count_if(pay_amount < 0 OR pay_amount > 20000) FROM clean_taps
)
SELECT rule, severity, CAST(failures AS BIGINT) AS failures,
  CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
FROM counts
