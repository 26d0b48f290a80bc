WITH r AS (SELECT stream, count(DISTINCT pos) AS n FROM log_records GROUP BY stream),
     g AS (SELECT DISTINCT stream FROM log_streams)
SELECT coalesce(r.stream, g.stream) AS stream, g.stream IS NOT NULL AS registered, coalesce(r.n, 0) AS n_records
FROM r FULL JOIN g ON r.stream = g.stream
