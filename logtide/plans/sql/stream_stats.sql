WITH d AS (SELECT DISTINCT stream, pos, txid FROM log_records),
     a AS (SELECT stream, count(*) AS n, min(txid) AS first_txid, max(txid) AS last_txid FROM d GROUP BY stream),
     names AS (SELECT stream FROM log_streams UNION SELECT stream FROM log_records)
SELECT names.stream, coalesce(a.n, 0) AS n, a.first_txid, a.last_txid FROM names LEFT JOIN a ON names.stream = a.stream
