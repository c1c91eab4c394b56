SELECT 'taps' AS _dbt_source_relation, *, CAST(NULL AS VARCHAR) AS gateId FROM taps
UNION ALL
SELECT 'taps_archive', transID, payCardID, payCardBank, NULL, payCardSex, TRY_CAST(payCardBirthDate AS INTEGER),
  corridorID, corridorName, TRY_CAST(direction AS DOUBLE), tapInStops, NULL, NULL, NULL, NULL, tapInTime,
  tapOutStops, NULL, NULL, NULL, NULL, tapOutTime, TRY_CAST(payAmount AS DOUBLE), NULL, gateId
FROM taps_archive
