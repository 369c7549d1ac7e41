WITH @clean@, @holidays@, @session@,
s AS (SELECT pair_id, count(*) AS strict_rows, count(DISTINCT bar_ms) AS strict_keys FROM strict GROUP BY pair_id),
t AS (SELECT pair_id, count(*) AS session_rows FROM session GROUP BY pair_id),
lost AS (SELECT pair_id, count(*) AS lost FROM (SELECT DISTINCT pair_id, bar_ms FROM strict
         EXCEPT SELECT pair_id, slot_ms FROM session) GROUP BY pair_id),
added AS (SELECT pair_id, count(*) AS added FROM (SELECT DISTINCT pair_id, slot_ms FROM session
          EXCEPT SELECT pair_id, bar_ms FROM strict) GROUP BY pair_id)
SELECT p.pair_id, coalesce(strict_rows, 0) AS strict_rows, coalesce(session_rows, 0) AS session_rows,
       coalesce(strict_rows, 0) - coalesce(session_rows, 0) AS row_delta,
       coalesce(lost, 0) AS lost, coalesce(added, 0) AS added,
       coalesce(strict_rows, 0) - coalesce(strict_keys, 0) AS duplicates
FROM pairs p LEFT JOIN s USING (pair_id) LEFT JOIN t USING (pair_id)
LEFT JOIN lost USING (pair_id) LEFT JOIN added USING (pair_id)
