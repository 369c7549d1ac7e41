WITH @clean@, @holidays@, @session@
SELECT pair_id, make_timestamp(bar_ms * 1000) AS datetime_utc FROM (
  SELECT pair_id, bar_ms FROM strict EXCEPT SELECT pair_id, slot_ms FROM session)
