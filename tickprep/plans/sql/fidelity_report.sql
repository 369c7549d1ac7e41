WITH @clean@, @holidays@, @session@,
st AS (SELECT pair_id, count(*) AS n FROM strict GROUP BY pair_id),
se AS (SELECT pair_id, count(*) AS n, count(*) FILTER (WHERE leg0_real) AS r0,
              count(*) FILTER (WHERE leg1_real) AS r1 FROM session GROUP BY pair_id),
rows AS (
  SELECT p.pair_id, 'strict' AS table_name, 0 AS leg, p.leg0 AS symbol, coalesce(st.n, 0) AS total_bars, coalesce(st.n, 0) AS real_bars
  FROM pairs p LEFT JOIN st USING (pair_id)
  UNION ALL SELECT p.pair_id, 'strict', 1, p.leg1, coalesce(st.n, 0), coalesce(st.n, 0) FROM pairs p LEFT JOIN st USING (pair_id)
  UNION ALL SELECT p.pair_id, 'session', 0, p.leg0, coalesce(se.n, 0), coalesce(se.r0, 0) FROM pairs p LEFT JOIN se USING (pair_id)
  UNION ALL SELECT p.pair_id, 'session', 1, p.leg1, coalesce(se.n, 0), coalesce(se.r1, 0) FROM pairs p LEFT JOIN se USING (pair_id))
SELECT pair_id, table_name, leg, symbol, total_bars, real_bars,
       CASE WHEN total_bars > 0 THEN 100.0 * real_bars / total_bars END AS fidelity_pct
FROM rows
