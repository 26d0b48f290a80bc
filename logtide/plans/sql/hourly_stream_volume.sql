WITH d AS (SELECT DISTINCT stream, pos, txid, payload FROM log_records
           WHERE starts_with(stream, 'adevents-') OR starts_with(stream, 'filecopy-'))
SELECT stream, make_timestamp((txid - txid % 3600000) * 1000) AS hour, count(*) AS n, sum(octet_length(payload)) AS bytes
FROM d GROUP BY ALL
