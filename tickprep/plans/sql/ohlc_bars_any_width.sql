WITH @clean@,
origin AS (SELECT symbol, min(time_msc) // 86400000 * 86400000 AS o FROM clean GROUP BY symbol),
tagged AS (SELECT c.*, o + (c.time_msc - o) // 420000 * 420000 AS b FROM clean c JOIN origin USING (symbol))
SELECT symbol, make_timestamp(b * 1000) AS datetime_utc,
       arg_min((bid + ask) / 2, time_msc) AS open, max((bid + ask) / 2) AS high,
       min((bid + ask) / 2) AS low, arg_max((bid + ask) / 2, time_msc) AS close,
       arg_max(bid, time_msc) AS bid, arg_max(ask, time_msc) AS ask, max(spread) AS spread
FROM tagged GROUP BY symbol, b
