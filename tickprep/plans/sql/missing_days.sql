WITH r AS (SELECT DISTINCT * FROM fetch_requests),
v AS (
  SELECT symbol, TRY_CAST(start_date AS DATE) AS s, TRY_CAST(end_date AS DATE) AS e FROM r
  WHERE symbol IS NOT NULL
    AND regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND strftime(try_strptime(start_date, '%Y-%m-%d'), '%Y-%m-%d') = start_date
    AND strftime(try_strptime(end_date, '%Y-%m-%d'), '%Y-%m-%d') = end_date
    AND TRY_CAST(start_date AS DATE) <= TRY_CAST(end_date AS DATE)),
d AS (SELECT DISTINCT symbol, CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS day FROM v)
SELECT symbol, day FROM d
EXCEPT SELECT symbol, day FROM stored_days
