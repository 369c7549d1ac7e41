WITH @clean@, @holidays@, @session@,
wide AS (
  SELECT a.pair_id, a.slot_ms,
         a.open AS leg0_open, a.high AS leg0_high, a.low AS leg0_low, a.close AS leg0_close,
         a.bid AS leg0_bid, a.ask AS leg0_ask, a.spread AS leg0_spread,
         b.open AS leg1_open, b.high AS leg1_high, b.low AS leg1_low, b.close AS leg1_close,
         b.bid AS leg1_bid, b.ask AS leg1_ask, b.spread AS leg1_spread
  FROM placed a JOIN placed b ON a.pair_id = b.pair_id AND a.slot = b.slot AND a.leg = 0 AND b.leg = 1)
SELECT pair_id, make_timestamp(slot_ms * 1000) AS datetime_utc, * EXCLUDE (pair_id, slot_ms) FROM wide
