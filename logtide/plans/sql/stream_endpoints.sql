WITH d AS (SELECT DISTINCT stream, pos, payload FROM log_records),
     a AS (SELECT stream, min(pos) AS first_pos, max(pos) AS last_pos, arg_max(payload, pos) AS last_payload FROM d GROUP BY stream),
     names AS (SELECT stream FROM log_streams UNION SELECT stream FROM log_records)
SELECT names.stream, a.first_pos, coalesce(a.last_pos, -1) AS last_pos, a.last_payload
FROM names LEFT JOIN a ON names.stream = a.stream
