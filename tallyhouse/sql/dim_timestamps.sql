{{detail_layer}}
SELECT CAST(row_number() OVER (ORDER BY ts) AS BIGINT) AS id, ts, CAST(year(ts) AS INTEGER) AS year,
       CAST(month(ts) AS INTEGER) AS month, CAST(day(ts) AS INTEGER) AS day, strftime(ts, '%H:%M:%S') AS time,
       CAST(ts AS DATE) AS date
FROM valid_ts
