WITH @clean@, @holidays@, @session@,
s AS (SELECT pair_id, count(*) AS n FROM strict GROUP BY pair_id),
t AS (SELECT pair_id, count(*) AS n, count(*) FILTER (WHERE leg0_real) AS r0, count(*) FILTER (WHERE leg1_real) AS r1,
             corr(leg0_close, leg1_close) AS c, stddev_samp(leg0_close) AS sx, stddev_samp(leg1_close) AS sy
      FROM session GROUP BY pair_id)
SELECT p.pair_id, coalesce(s.n, 0) AS strict_rows, coalesce(t.n, 0) AS session_rows,
       100.0 * t.r0 / t.n AS leg0_fidelity_pct, 100.0 * t.r1 / t.n AS leg1_fidelity_pct,
       CASE WHEN t.n >= 2 AND sx > 0 AND sy > 0 THEN c END AS correlation
FROM pairs p LEFT JOIN s USING (pair_id) LEFT JOIN t USING (pair_id)
