WITH @clean@, @holidays@, @session@,
one AS (
  SELECT p.pair_id, p.slot, p.slot_ms, p.leg, f.src, f.open, f.high, f.low, f.close, f.bid, f.ask, f.spread
  FROM placed p LEFT JOIN filled f ON f.pair_id = p.pair_id AND f.slot = p.slot AND f.leg = p.leg)
SELECT a.pair_id, make_timestamp(a.slot_ms * 1000) AS datetime_utc,
       a.open AS leg0_open, a.high AS leg0_high, a.low AS leg0_low, a.close AS leg0_close,
       a.bid AS leg0_bid, a.ask AS leg0_ask, a.spread AS leg0_spread,
       b.open AS leg1_open, b.high AS leg1_high, b.low AS leg1_low, b.close AS leg1_close,
       b.bid AS leg1_bid, b.ask AS leg1_ask, b.spread AS leg1_spread,
       coalesce(a.src <> a.slot, false) AS leg0_filled, coalesce(b.src <> b.slot, false) AS leg1_filled
FROM one a JOIN one b ON a.pair_id = b.pair_id AND a.slot = b.slot AND a.leg = 0 AND b.leg = 1
