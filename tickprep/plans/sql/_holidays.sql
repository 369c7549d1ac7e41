span AS (
  SELECT year(make_timestamp(min(time_msc) * 1000)) - 1 AS y0,
         year(make_timestamp(max(time_msc) * 1000)) + 1 AS y1 FROM ticks),
yrs AS (SELECT unnest(range(y0, y1 + 2)) AS y FROM span),
fixed AS (
  SELECT make_date(y, m, d) AS dt FROM yrs,
         (VALUES (1, 1, 0), (6, 19, 2021), (7, 4, 0), (12, 25, 0)) f(m, d, since)
  WHERE y >= since),
nth AS (
  SELECT make_date(y, m, 1) + CAST((wd - dayofweek(make_date(y, m, 1)) + 7) % 7 + 7 * (n - 1) AS INTEGER) AS day
  FROM yrs, (VALUES (1, 1, 3, 1986), (2, 1, 3, 0), (9, 1, 1, 0), (11, 4, 4, 0)) w(m, wd, n, since)
  WHERE y >= since),
holidays AS (
  SELECT DISTINCT day FROM (
    SELECT CASE dayofweek(dt) WHEN 6 THEN dt - 1 WHEN 0 THEN dt + 1 ELSE dt END AS day FROM fixed
    UNION ALL SELECT day FROM nth
    UNION ALL SELECT make_date(y, 5, 31) - CAST((dayofweek(make_date(y, 5, 31)) + 6) % 7 AS INTEGER) FROM yrs)
  WHERE day BETWEEN (SELECT make_date(y0, 1, 1) FROM span) AND (SELECT make_date(y1, 12, 31) FROM span))
