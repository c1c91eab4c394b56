SELECT nullif(transID, '') AS transID, nullif(payCardID, '') AS payCardID, nullif(payCardBank, '') AS payCardBank,
  nullif(payCardSex, '') AS payCardSex, nullif(payCardBirthDate, '') AS payCardBirthDate,
  nullif(corridorID, '') AS corridorID, nullif(corridorName, '') AS corridorName, nullif(direction, '') AS direction,
  nullif(tapInStops, '') AS tapInStops, tapInTime, nullif(tapOutStops, '') AS tapOutStops, tapOutTime,
  nullif(payAmount, '') AS payAmount, nullif(gateId, '') AS gateId
FROM taps_archive
