WITH known AS (SELECT DISTINCT symbol FROM ticks),
rep AS (
  SELECT a.pair_id, min(b.pair_id) AS repeat_of FROM pairs a JOIN pairs b
    ON b.pair_id < a.pair_id AND ((a.leg0 = b.leg0 AND a.leg1 = b.leg1) OR (a.leg0 = b.leg1 AND a.leg1 = b.leg0))
  GROUP BY a.pair_id)
SELECT p.pair_id, p.leg0 IN (SELECT symbol FROM known) AS leg0_known, p.leg1 IN (SELECT symbol FROM known) AS leg1_known,
       p.leg0 = p.leg1 AS same_legs, rep.repeat_of,
       (p.leg0 IN (SELECT symbol FROM known)) AND (p.leg1 IN (SELECT symbol FROM known)) AND p.leg0 <> p.leg1
         AND rep.repeat_of IS NULL AS usable
FROM pairs p LEFT JOIN rep USING (pair_id)
