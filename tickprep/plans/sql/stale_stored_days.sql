WITH st AS (SELECT DISTINCT symbol, day, written_at FROM stored_days)
SELECT st.symbol, st.day, st.written_at, count(*) AS missed_rows
FROM st JOIN ticks t ON t.symbol = st.symbol
  AND DATE '1970-01-01' + CAST(t.time_msc // 86400000 AS INTEGER) = st.day AND t.ingested_at > st.written_at
GROUP BY ALL
