WITH d AS (SELECT DISTINCT pos, txid FROM log_records WHERE stream = 'adevents-firehose'),
     n AS (SELECT *, row_number() OVER (ORDER BY pos) - 1 AS i FROM d)
SELECT pos AS src_pos, 'firehose-part-' || (i % 4) AS stream, i // 4 AS seq, txid FROM n
