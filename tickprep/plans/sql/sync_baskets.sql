WITH @clean@,
members AS (
  SELECT asset_class, symbol, row_number() OVER (PARTITION BY asset_class ORDER BY symbol) AS position
  FROM (SELECT DISTINCT asset_class, symbol FROM symbols WHERE symbol IN (SELECT symbol FROM bars))),
days AS (
  SELECT DISTINCT asset_class, day_no FROM (
    SELECT m.asset_class, unnest(range(min(bar_ms) // 86400000, max(bar_ms) // 86400000 + 1)) AS day_no
    FROM members m JOIN bars USING (symbol) GROUP BY m.asset_class, m.symbol)
  WHERE DATE '1970-01-01' + day_no::INT NOT IN
        (DATE '2024-01-01', DATE '2024-01-15', DATE '2024-02-12', DATE '2024-02-19')),
grid AS (
  SELECT asset_class, slot_ms, row_number() OVER (PARTITION BY asset_class ORDER BY slot_ms) AS slot
  FROM (SELECT asset_class, day_no * 86400000 + unnest(range(59460000, 82800000, 60000)) AS slot_ms FROM days)),
placed AS (
  SELECT g.asset_class, g.slot_ms, g.slot, m.symbol, m.position, b.open, b.high, b.low, b.close, b.bid, b.ask, b.spread,
         max(CASE WHEN b.close IS NOT NULL THEN g.slot END)
             OVER (PARTITION BY g.asset_class, m.symbol ORDER BY g.slot) AS src
  FROM grid g JOIN members m USING (asset_class)
  LEFT JOIN bars b ON b.symbol = m.symbol AND b.bar_ms = g.slot_ms),
filled AS (
  SELECT p.asset_class, p.slot_ms, p.symbol, p.position, r.open, r.high, r.low, r.close, r.bid, r.ask, r.spread
  FROM placed p LEFT JOIN placed r
    ON r.asset_class = p.asset_class AND r.symbol = p.symbol AND r.slot = p.src AND p.slot - p.src <= 5)
SELECT asset_class, make_timestamp(slot_ms * 1000) AS datetime_utc, symbol, open, high, low, close, bid, ask, spread
FROM filled
QUALIFY count(CASE WHEN position <= 2 THEN close END) OVER (PARTITION BY asset_class, slot_ms) = 2
