WITH @clean@, @holidays@, @session@,
s AS (SELECT pair_id, count(*) AS n FROM strict GROUP BY pair_id),
t AS (SELECT pair_id, count(*) AS n FROM session GROUP BY pair_id)
SELECT p.pair_id, coalesce(s.n, 0) AS strict_rows, coalesce(t.n, 0) AS session_rows,
       coalesce(s.n, 0) - coalesce(t.n, 0) AS row_delta
FROM pairs p LEFT JOIN s USING (pair_id) LEFT JOIN t USING (pair_id)
