WITH r AS (SELECT DISTINCT pos, txid, payload FROM log_records WHERE stream = 'console-00000'),
     p0 AS (SELECT min(pos) AS p FROM r WHERE txid >= 130)
SELECT pos, txid, payload FROM r, p0 WHERE r.pos >= p0.p ORDER BY pos LIMIT 50
