WITH @clean@, @holidays@, @session@,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pair_id ORDER BY slot_ms) AS h,
            row_number() OVER (PARTITION BY pair_id ORDER BY slot_ms DESC) AS t FROM session),
picked AS (SELECT 'head' AS position, h AS rank, * FROM ranked WHERE h <= 5
           UNION ALL SELECT 'tail', t, * FROM ranked WHERE t <= 5)
SELECT position, CAST(rank AS INTEGER) AS rank, pair_id, make_timestamp(slot_ms * 1000) AS datetime_utc,
       leg0_open, leg0_high, leg0_low, leg0_close, leg0_bid, leg0_ask, leg0_spread,
       leg1_open, leg1_high, leg1_low, leg1_close, leg1_bid, leg1_ask, leg1_spread
FROM picked
