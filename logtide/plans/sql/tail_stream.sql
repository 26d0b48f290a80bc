SELECT DISTINCT pos, txid, payload FROM log_records WHERE stream = 'console-00000' AND txid >= 0
