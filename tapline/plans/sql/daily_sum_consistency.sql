-- uses: daily_ridership
SELECT * FROM (
  SELECT trip_date, CAST(sum(complete_trips) + sum(incomplete_trips) AS BIGINT) AS parts_total,
    CAST(sum(total_trips) AS BIGINT) AS total
  FROM daily_ridership GROUP BY trip_date
) WHERE parts_total <> total
