legs AS (SELECT pair_id, 0 AS leg, leg0 AS symbol FROM pairs UNION ALL SELECT pair_id, 1, leg1 FROM pairs),
spans AS (SELECT symbol, min(time_msc) // 86400000 AS d0, max(time_msc) // 86400000 AS d1 FROM clean GROUP BY symbol),
covered AS (
  SELECT DISTINCT pair_id, day_no FROM (
    SELECT l.pair_id, unnest(range(s.d0, s.d1 + 1)) AS day_no FROM legs l JOIN spans s USING (symbol))),
gdays AS (
  SELECT pair_id, day_no, row_number() OVER (PARTITION BY pair_id ORDER BY day_no) - 1 AS rk
  FROM covered WHERE day_no NOT IN (SELECT day - DATE '1970-01-01' FROM holidays)),
grid AS (
  SELECT pair_id, day_no, rk * 389 + pos AS slot, day_no * 86400000 + 59460000 + pos * 60000 AS slot_ms
  FROM (SELECT pair_id, day_no, rk, unnest(range(0, 389)) AS pos FROM gdays)),
legbars AS (SELECT l.pair_id, l.leg, b.* FROM legs l JOIN bars b USING (symbol)),
placed AS (
  SELECT g.pair_id, g.slot, g.slot_ms, lg.leg, b.open, b.high, b.low, b.close, b.bid, b.ask, b.spread
  FROM grid g JOIN (VALUES (0), (1)) lg(leg) ON TRUE
  LEFT JOIN legbars b ON b.pair_id = g.pair_id AND b.leg = lg.leg AND b.bar_ms = g.slot_ms),
sourced AS (
  SELECT *, max(CASE WHEN close IS NOT NULL THEN slot END)
              OVER (PARTITION BY pair_id, leg ORDER BY slot ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS src
  FROM placed),
filled AS (
  SELECT s.pair_id, s.slot, s.slot_ms, s.leg, s.src, r.open, r.high, r.low, r.close, r.bid, r.ask, r.spread
  FROM sourced s JOIN placed r ON r.pair_id = s.pair_id AND r.leg = s.leg AND r.slot = s.src
  WHERE s.slot - s.src <= 5),
session AS (
  SELECT a.pair_id, a.slot_ms, a.src = a.slot AS leg0_real, b.src = b.slot AS leg1_real,
         a.open AS leg0_open, a.high AS leg0_high, a.low AS leg0_low, a.close AS leg0_close,
         a.bid AS leg0_bid, a.ask AS leg0_ask, a.spread AS leg0_spread,
         b.open AS leg1_open, b.high AS leg1_high, b.low AS leg1_low, b.close AS leg1_close,
         b.bid AS leg1_bid, b.ask AS leg1_ask, b.spread AS leg1_spread
  FROM filled a JOIN filled b ON a.pair_id = b.pair_id AND a.slot = b.slot AND a.leg = 0 AND b.leg = 1),
strict AS (
  SELECT p.pair_id, a.bar_ms FROM pairs p JOIN bars a ON a.symbol = p.leg0
  JOIN bars b ON b.symbol = p.leg1 AND b.bar_ms = a.bar_ms)
