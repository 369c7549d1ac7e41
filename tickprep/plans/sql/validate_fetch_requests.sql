WITH r AS (SELECT DISTINCT * FROM fetch_requests),
p AS (
  SELECT request_id, symbol,
         CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              AND strftime(try_strptime(start_date, '%Y-%m-%d'), '%Y-%m-%d') = start_date
              THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END AS start_day,
         CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              AND strftime(try_strptime(end_date, '%Y-%m-%d'), '%Y-%m-%d') = end_date
              THEN CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END AS end_day
  FROM r)
SELECT request_id, symbol, start_day, end_day,
       coalesce(symbol IS NOT NULL AND start_day IS NOT NULL AND end_day IS NOT NULL AND start_day <= end_day, false) AS valid,
       CASE WHEN symbol IS NOT NULL AND start_day <= end_day THEN CAST(end_day - start_day + 1 AS INTEGER) END AS days
FROM p
