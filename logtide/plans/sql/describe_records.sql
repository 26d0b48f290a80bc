SELECT DISTINCT stream, pos, txid, octet_length(payload) AS n_bytes FROM log_records
