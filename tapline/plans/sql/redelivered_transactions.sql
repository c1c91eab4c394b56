WITH delivered AS (
  SELECT transID, CAST(loadedAt AS DATE) AS load_date, min(CAST(loadedAt AS DATE)) OVER (
      PARTITION BY transID, payCardID, payCardBank, payCardName, payCardSex, payCardBirthDate, corridorID, corridorName, direction,
        tapInStops, tapInStopsName, tapInStopsLat, tapInStopsLon, stopStartSeq, tapInTime,
        tapOutStops, tapOutStopsName, tapOutStopsLat, tapOutStopsLon, stopEndSeq, tapOutTime, payAmount
    ) AS seen
  FROM taps
), deliveries AS (
  SELECT transID, load_date, count(*) AS delivered_rows, bool_and(seen < load_date) AS adds_nothing FROM delivered GROUP BY 1, 2
)
SELECT b.transID, b.load_date, min(a.load_date) AS first_load_date, any_value(b.delivered_rows) AS delivered_rows,
  sum(a.delivered_rows) AS earlier_rows, any_value(b.adds_nothing) AS adds_nothing
FROM deliveries b JOIN deliveries a ON a.transID = b.transID AND a.load_date < b.load_date
GROUP BY 1, 2
