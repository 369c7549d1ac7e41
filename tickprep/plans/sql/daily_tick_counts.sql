SELECT symbol, DATE '1970-01-01' + CAST(time_msc // 86400000 AS INTEGER) AS day,
       count(*) AS rows, count(DISTINCT seq) AS deliveries,
       count(*) FILTER (WHERE epoch_us(ingested_at) >= (time_msc // 86400000 + 1) * 86400000000) AS late_rows
FROM ticks GROUP BY ALL
