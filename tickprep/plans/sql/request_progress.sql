WITH r AS (SELECT DISTINCT * FROM fetch_requests),
v AS (
  SELECT request_id, symbol, TRY_CAST(start_date AS DATE) AS s, TRY_CAST(end_date AS DATE) AS e FROM r
  WHERE symbol IS NOT NULL
    AND regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND strftime(try_strptime(start_date, '%Y-%m-%d'), '%Y-%m-%d') = start_date
    AND strftime(try_strptime(end_date, '%Y-%m-%d'), '%Y-%m-%d') = end_date
    AND TRY_CAST(start_date AS DATE) <= TRY_CAST(end_date AS DATE)),
d AS (SELECT request_id, symbol, CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS day FROM v),
st AS (SELECT DISTINCT symbol, day FROM stored_days),
td AS (SELECT DISTINCT symbol, DATE '1970-01-01' + CAST(time_msc // 86400000 AS INTEGER) AS day FROM ticks),
f AS (SELECT d.request_id, st.day IS NOT NULL AS stored, td.day IS NOT NULL AS in_feed
      FROM d LEFT JOIN st ON st.symbol = d.symbol AND st.day = d.day LEFT JOIN td ON td.symbol = d.symbol AND td.day = d.day)
SELECT request_id, CAST(count(*) AS INTEGER) AS requested_days, CAST(count(*) FILTER (WHERE stored) AS INTEGER) AS stored_days,
       CAST(count(*) FILTER (WHERE NOT stored) AS INTEGER) AS missing_days,
       CAST(count(*) FILTER (WHERE NOT stored AND in_feed) AS INTEGER) AS fetchable_days
FROM f GROUP BY request_id
