WITH @clean@
SELECT symbol, make_timestamp(bar_ms * 1000) AS datetime_utc, open, high, low, close, bid, ask, spread FROM bars
