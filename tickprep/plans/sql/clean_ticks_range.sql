WITH ranged AS (
  SELECT * FROM ticks
  WHERE DATE '1970-01-01' + CAST(time_msc // 86400000 AS INTEGER) BETWEEN DATE '2024-01-08' AND DATE '2024-01-21'),
valid AS (
  SELECT symbol, time_msc, bid, ask, seq FROM ranged
  WHERE bid IS NOT NULL AND ask IS NOT NULL AND NOT isnan(bid) AND NOT isnan(ask)
    AND bid > 0 AND ask > 0 AND ask >= bid),
dedup AS (
  SELECT symbol, time_msc, bid, ask, seq, ask - bid AS spread FROM valid
  QUALIFY row_number() OVER (PARTITION BY symbol, time_msc ORDER BY seq DESC) = 1),
thresholds AS (SELECT symbol, quantile_cont(spread, 0.99) AS p99 FROM dedup GROUP BY symbol)
SELECT d.symbol, make_timestamp(d.time_msc * 1000) AS datetime_utc, d.bid, d.ask, d.spread, d.seq
FROM dedup d JOIN thresholds t USING (symbol) WHERE d.spread < 5 * t.p99
