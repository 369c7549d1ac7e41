WITH @clean@, @holidays@, @session@
SELECT pair_id, count(*) AS rows, make_timestamp(min(slot_ms) * 1000) AS first_minute,
       make_timestamp(max(slot_ms) * 1000) AS last_minute
FROM session GROUP BY pair_id
