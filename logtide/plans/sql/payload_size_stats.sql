WITH d AS (SELECT DISTINCT stream, pos, payload FROM log_records)
SELECT stream, count(*) AS n, sum(octet_length(payload)) AS total_bytes, min(octet_length(payload)) AS min_bytes,
       max(octet_length(payload)) AS max_bytes, sum(octet_length(payload))::DOUBLE / count(*) AS mean_bytes
FROM d GROUP BY stream
