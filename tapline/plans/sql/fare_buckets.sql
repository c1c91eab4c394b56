-- uses: clean_taps
SELECT CAST(CASE WHEN pay_amount IS NULL THEN NULL WHEN pay_amount < 0 THEN 0 WHEN pay_amount >= 20000 THEN 5
                 ELSE floor(pay_amount / 5000) + 1 END AS BIGINT) AS bucket,
  count(*) AS taps
FROM clean_taps GROUP BY 1
