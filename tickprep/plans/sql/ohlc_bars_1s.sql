WITH @clean@
SELECT symbol, make_timestamp((time_msc - time_msc % 1000) * 1000) AS datetime_utc,
       arg_min((bid + ask) / 2, time_msc) AS open, max((bid + ask) / 2) AS high,
       min((bid + ask) / 2) AS low, arg_max((bid + ask) / 2, time_msc) AS close,
       arg_max(bid, time_msc) AS bid, arg_max(ask, time_msc) AS ask, max(spread) AS spread
FROM clean GROUP BY symbol, time_msc - time_msc % 1000
