WITH @clean@
SELECT symbol, make_timestamp(time_msc * 1000) AS datetime_utc, bid, ask, spread, seq FROM clean
