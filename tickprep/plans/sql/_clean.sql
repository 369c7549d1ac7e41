valid AS (
  SELECT symbol, time_msc, bid, ask, seq FROM ticks
  WHERE bid IS NOT NULL AND ask IS NOT NULL AND NOT isnan(bid) AND NOT isnan(ask)
    AND bid > 0 AND ask > 0 AND ask >= bid),
dedup AS (
  SELECT symbol, time_msc, bid, ask, seq, ask - bid AS spread FROM valid
  QUALIFY row_number() OVER (PARTITION BY symbol, time_msc ORDER BY seq DESC) = 1),
thresholds AS (
  SELECT symbol, count(*) AS ticks, quantile_cont(spread, 0.99) AS p99_spread
  FROM dedup GROUP BY symbol),
clean AS (
  SELECT d.* FROM dedup d JOIN thresholds t USING (symbol) WHERE d.spread < 5 * t.p99_spread),
bars AS (
  SELECT symbol, time_msc - time_msc % 60000 AS bar_ms,
         arg_min((bid + ask) / 2, time_msc) AS open, max((bid + ask) / 2) AS high,
         min((bid + ask) / 2) AS low, arg_max((bid + ask) / 2, time_msc) AS close,
         arg_max(bid, time_msc) AS bid, arg_max(ask, time_msc) AS ask, max(spread) AS spread
  FROM clean GROUP BY symbol, bar_ms)
