WITH @clean@, @holidays@,
closes AS (
  SELECT symbol, time_msc // 86400000 AS day_no, arg_max((bid + ask) / 2, time_msc) AS close FROM clean
  WHERE time_msc % 86400000 >= 59460000 AND time_msc % 86400000 < 82800000
    AND DATE '1970-01-01' + (time_msc // 86400000)::INT NOT IN (SELECT day FROM holidays)
  GROUP BY ALL),
returns AS (
  SELECT c.symbol, day_no, asset_class, lag(day_no) OVER days AS before, ln(close / lag(close) OVER days) AS ret
  FROM closes c JOIN (SELECT DISTINCT symbol, asset_class FROM symbols) USING (symbol)
  WINDOW days AS (PARTITION BY c.symbol ORDER BY day_no)),
compared AS (
  SELECT a.symbol, b.symbol AS partner, corr(a.ret, b.ret) AS correlation, count(*) AS days
  FROM returns a JOIN returns b USING (asset_class, day_no, before)
  WHERE a.symbol <> b.symbol GROUP BY ALL
  HAVING count(*) >= 20 AND min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret))
SELECT symbol, partner, row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 12) DESC, partner)::INT AS position,
       correlation, days,
       EXISTS (SELECT 1 FROM pairs WHERE (leg0, leg1) IN ((symbol, partner), (partner, symbol))) AS listed
FROM compared QUALIFY position <= 5
