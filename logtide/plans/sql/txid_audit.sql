WITH d AS (SELECT DISTINCT stream, pos, txid FROM log_records),
     l AS (SELECT stream, pos, txid, lag(txid) OVER w AS c, row_number() OVER w - 1 AS rn
           FROM d WINDOW w AS (PARTITION BY stream ORDER BY pos))
SELECT stream, count(*) AS n,
       count(*) FILTER (WHERE txid = c) AS repeats,
       count(*) FILTER (WHERE txid < c) AS decreases,
       count(*) FILTER (WHERE txid > c + 1) AS gaps,
       bool_and(txid = rn) AS dense
FROM l GROUP BY stream
