WITH @clean@, @holidays@, @session@,
lost AS (SELECT pair_id, bar_ms FROM strict EXCEPT SELECT pair_id, slot_ms FROM session)
SELECT pair_id, CAST(rank AS INTEGER) AS rank, make_timestamp(bar_ms * 1000) AS datetime_utc FROM (
  SELECT *, row_number() OVER (PARTITION BY pair_id ORDER BY bar_ms) AS rank FROM lost) WHERE rank <= 10
