WITH @clean@, @holidays@, @session@
SELECT pair_id, count(*) AS rows,
       regr_intercept(leg0_close, leg1_close) AS alpha,
       regr_slope(leg0_close, leg1_close) AS beta,
       CASE WHEN var_pop(leg0_close) > 0 THEN regr_r2(leg0_close, leg1_close) END AS r2
FROM session GROUP BY pair_id
