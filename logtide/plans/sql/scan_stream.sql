SELECT DISTINCT pos, txid, payload FROM log_records WHERE stream = 'adevents-firehose'
