SELECT stream, created_at FROM log_streams
UNION ALL
SELECT DISTINCT stream, NULL::TIMESTAMP AS created_at FROM log_records
WHERE stream NOT IN (SELECT stream FROM log_streams)
