-- uses: clean_taps
WITH judged AS (
  SELECT transaction_id, corridor_id, list_sort(list_filter([
    CASE WHEN transaction_id IS NULL THEN 'not_null_transaction_id' END,
    CASE WHEN card_bank IS NULL THEN 'not_null_card_bank' END,
    CASE WHEN card_sex IS NULL THEN 'not_null_card_sex' END,
    CASE WHEN birth_year IS NULL THEN 'not_null_birth_year' END,
    CASE WHEN age_years IS NULL THEN 'not_null_age_years' END,
    CASE WHEN direction IS NULL THEN 'not_null_direction' END,
    CASE WHEN tap_in_time IS NULL THEN 'not_null_tap_in_time' END,
    CASE WHEN card_bank NOT IN ('dki', 'emoney', 'brizzi', 'bni', 'online', 'flazz') THEN 'accepted_values_card_bank' END,
    CASE WHEN card_sex NOT IN ('F', 'M') THEN 'accepted_values_card_sex' END,
    CASE WHEN direction NOT IN (0, 1) THEN 'accepted_values_direction' END,
    CASE WHEN birth_year NOT BETWEEN 1920 AND 2020 THEN 'range_birth_year' END,
    CASE WHEN age_years NOT BETWEEN 3 AND 103 THEN 'range_age_years' END,
    CASE WHEN pay_amount NOT BETWEEN 0 AND 20000 THEN 'range_pay_amount' END
  ], lambda rule: rule IS NOT NULL)) AS broken_rules
  FROM clean_taps
)
SELECT * FROM judged WHERE len(broken_rules) > 0
