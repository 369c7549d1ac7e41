WITH @clean@,
spans AS (SELECT symbol, min(bar_ms) AS lo, max(bar_ms) AS hi FROM bars GROUP BY symbol),
dense AS (SELECT symbol, unnest(range(lo, hi + 60000, 60000)) AS bar_ms FROM spans)
SELECT d.symbol, make_timestamp(d.bar_ms * 1000) AS datetime_utc, b.close AS raw
FROM dense d LEFT JOIN bars b USING (symbol, bar_ms)
