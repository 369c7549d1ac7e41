WITH @clean@, @holidays@, @session@
SELECT pair_id, make_timestamp(slot_ms * 1000) AS datetime_utc, leg0_real, leg1_real FROM session
