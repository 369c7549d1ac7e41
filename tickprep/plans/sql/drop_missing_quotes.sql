SELECT symbol, make_timestamp(time_msc * 1000) AS datetime_utc, bid, ask, seq FROM ticks
WHERE bid IS NOT NULL AND ask IS NOT NULL AND NOT isnan(bid) AND NOT isnan(ask)
