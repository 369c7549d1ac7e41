WITH @clean@,
l0 AS (SELECT p.pair_id, b.* FROM pairs p JOIN bars b ON b.symbol = p.leg0),
l1 AS (SELECT p.pair_id, b.* FROM pairs p JOIN bars b ON b.symbol = p.leg1)
SELECT coalesce(a.pair_id, b.pair_id) AS pair_id, make_timestamp(coalesce(a.bar_ms, b.bar_ms) * 1000) AS datetime_utc,
       a.open AS leg0_open, a.high AS leg0_high, a.low AS leg0_low, a.close AS leg0_close,
       a.bid AS leg0_bid, a.ask AS leg0_ask, a.spread AS leg0_spread,
       b.open AS leg1_open, b.high AS leg1_high, b.low AS leg1_low, b.close AS leg1_close,
       b.bid AS leg1_bid, b.ask AS leg1_ask, b.spread AS leg1_spread
FROM l0 a FULL OUTER JOIN l1 b ON a.pair_id = b.pair_id AND a.bar_ms = b.bar_ms
