SELECT symbol, make_timestamp(time_msc * 1000) AS datetime_utc,
       CASE WHEN isnan(bid) THEN NULL ELSE bid END AS bid,
       CASE WHEN isnan(ask) THEN NULL ELSE ask END AS ask, seq
FROM ticks
