-- uses: clean_taps
SELECT transaction_id,
  md5(coalesce(card_id, '_dbt_utils_surrogate_key_null_') || '-' || coalesce(corridor_id, '_dbt_utils_surrogate_key_null_')
      || '-' || coalesce(tap_in_stop_id, '_dbt_utils_surrogate_key_null_')) AS journey_key
FROM clean_taps
