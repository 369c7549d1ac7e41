WITH @clean@, @holidays@, @session@,
s AS (SELECT pair_id, count(*) AS n, count(DISTINCT bar_ms) AS k FROM strict GROUP BY pair_id)
SELECT p.pair_id, coalesce(n, 0) AS rows, coalesce(n - k, 0) AS duplicates FROM pairs p LEFT JOIN s USING (pair_id)
