WITH @clean@,
days AS (
  SELECT symbol, time_msc // 86400000 AS day_no,
         strftime(make_timestamp(min(time_msc) * 1000), '%H:%M') AS open_minute,
         strftime(make_timestamp(max(time_msc) * 1000), '%H:%M') AS close_minute
  FROM clean GROUP BY symbol, day_no),
marked AS (
  SELECT *, CASE WHEN lag(open_minute) OVER w = open_minute AND lag(close_minute) OVER w = close_minute
                 THEN 0 ELSE 1 END AS starts
  FROM days WINDOW w AS (PARTITION BY symbol ORDER BY day_no)),
grouped AS (SELECT *, sum(starts) OVER (PARTITION BY symbol ORDER BY day_no) AS regime FROM marked)
SELECT symbol, DATE '1970-01-01' + CAST(min(day_no) AS INTEGER) AS first_day,
       DATE '1970-01-01' + CAST(max(day_no) AS INTEGER) AS last_day, open_minute, close_minute,
       CAST(count(*) AS INTEGER) AS days
FROM grouped GROUP BY symbol, regime, open_minute, close_minute
