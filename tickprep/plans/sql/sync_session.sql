WITH @clean@, @holidays@, @session@
SELECT pair_id, make_timestamp(slot_ms * 1000) AS datetime_utc,
       leg0_open, leg0_high, leg0_low, leg0_close, leg0_bid, leg0_ask, leg0_spread,
       leg1_open, leg1_high, leg1_low, leg1_close, leg1_bid, leg1_ask, leg1_spread
FROM session
