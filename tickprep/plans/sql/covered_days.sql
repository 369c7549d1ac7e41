WITH @clean@, @holidays@, @session@
SELECT pair_id, DATE '1970-01-01' + CAST(day_no AS INTEGER) AS day FROM covered
