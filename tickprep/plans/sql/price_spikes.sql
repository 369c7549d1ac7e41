WITH @clean@,
medians AS (
  SELECT symbol, time_msc // 86400000 AS day_no, median((bid + ask) / 2) AS day_median
  FROM clean GROUP BY ALL HAVING count(*) >= 3)
SELECT symbol, make_timestamp(time_msc * 1000) AS datetime_utc, bid, ask, day_median, (bid + ask) / 2 / day_median - 1 AS deviation
FROM clean JOIN medians USING (symbol)
WHERE time_msc // 86400000 = day_no AND abs((bid + ask) / 2 - day_median) > 0.2 * day_median
