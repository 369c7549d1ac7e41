WITH @clean@,
steps AS (
  SELECT symbol, count(*) AS raw_rows,
         count(*) FILTER (WHERE bid IS NULL OR ask IS NULL OR isnan(bid) OR isnan(ask)) AS missing,
         count(*) FILTER (WHERE NOT (bid IS NULL OR ask IS NULL OR isnan(bid) OR isnan(ask))
                          AND (bid <= 0 OR ask <= 0)) AS nonpositive,
         count(*) FILTER (WHERE NOT (bid IS NULL OR ask IS NULL OR isnan(bid) OR isnan(ask))
                          AND bid > 0 AND ask > 0 AND ask < bid) AS crossed
  FROM ticks GROUP BY symbol)
SELECT s.symbol, s.raw_rows, s.missing, s.nonpositive, s.crossed,
       (SELECT count(*) FROM valid v WHERE v.symbol = s.symbol)
         - (SELECT count(*) FROM dedup d WHERE d.symbol = s.symbol) AS duplicates,
       (SELECT count(*) FROM dedup d WHERE d.symbol = s.symbol)
         - (SELECT count(*) FROM clean c WHERE c.symbol = s.symbol) AS spikes,
       (SELECT count(*) FROM clean c WHERE c.symbol = s.symbol) AS kept
FROM steps s
