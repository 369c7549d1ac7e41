WITH @clean@
SELECT symbol, DATE '1970-01-01' + CAST(time_msc // 86400000 AS INTEGER) AS day, count(*) AS ticks,
       make_timestamp(min(time_msc) * 1000) AS first_tick, make_timestamp(max(time_msc) * 1000) AS last_tick,
       count(*) FILTER (WHERE time_msc % 86400000 < 59460000 OR time_msc % 86400000 > 82799999) AS off_session_ticks
FROM clean GROUP BY ALL
