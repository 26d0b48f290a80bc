WITH d AS (SELECT DISTINCT stream, pos, txid, payload FROM log_records WHERE starts_with(stream, 'adevents-'))
SELECT stream, min(pos) AS pos, arg_min(txid, pos) AS txid, count(*) AS copies FROM d GROUP BY stream, payload
