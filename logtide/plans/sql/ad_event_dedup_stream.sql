WITH d AS (SELECT DISTINCT stream, pos, txid, payload FROM log_records WHERE starts_with(stream, 'adevents-')),
w AS (SELECT stream, pos, txid,
             max(txid) OVER (PARTITION BY stream, payload ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
      FROM d)
SELECT stream, pos, txid FROM w WHERE earlier IS NULL OR earlier < txid - 600000
