WITH @clean@, @holidays@, @session@,
per_day AS (SELECT pair_id, slot_ms // 86400000 AS day_no, count(*) AS n,
                   count(*) FILTER (WHERE leg0_real AND leg1_real) AS r FROM session GROUP BY ALL)
SELECT g.pair_id, DATE '1970-01-01' + CAST(g.day_no AS INTEGER) AS day,
       CAST(coalesce(n, 0) AS INTEGER) AS session_rows, CAST(coalesce(r, 0) AS INTEGER) AS both_real,
       CAST(coalesce(n, 0) - coalesce(r, 0) AS INTEGER) AS filled_rows, CAST(389 - coalesce(n, 0) AS INTEGER) AS dropped_slots
FROM gdays g LEFT JOIN per_day d ON d.pair_id = g.pair_id AND d.day_no = g.day_no
