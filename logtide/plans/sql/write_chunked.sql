WITH d AS (SELECT DISTINCT stream, pos, txid FROM log_records),
     n AS (SELECT *, (row_number() OVER (PARTITION BY stream ORDER BY pos) - 1) // 300 AS chunk FROM d)
SELECT stream, chunk, min(pos) AS first_pos, max(pos) AS last_pos, arg_min(txid, pos) AS first_txid, count(*) AS n
FROM n GROUP BY stream, chunk
