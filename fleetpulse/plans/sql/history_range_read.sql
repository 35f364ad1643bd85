SELECT * FROM history_store
WHERE did = '7781' AND sensor_name = 'speed'
  AND "timestamp" >= 1772409600000 AND "timestamp" < 1774828800000
ORDER BY "timestamp"
