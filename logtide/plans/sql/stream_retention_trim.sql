WITH r AS (SELECT DISTINCT stream, pos, txid, octet_length(payload) AS size FROM log_records),
m AS (SELECT stream, max(truncate_txid) AS mark FROM stream_truncations GROUP BY stream),
p AS (SELECT r.stream, min(pos) AS p0 FROM r JOIN m ON r.stream = m.stream AND txid >= mark GROUP BY r.stream),
n AS (SELECT stream FROM r UNION SELECT stream FROM m),
g AS (SELECT r.*, mark IS NOT NULL AND (p0 IS NULL OR pos < p0) AS gone
      FROM r LEFT JOIN m ON r.stream = m.stream LEFT JOIN p ON r.stream = p.stream)
SELECT n.stream, any_value(m.mark) AS truncate_txid, count(*) FILTER (WHERE gone) AS removed,
       coalesce(sum(size) FILTER (WHERE gone), 0)::BIGINT AS removed_bytes,
       count(*) FILTER (WHERE NOT gone) AS kept, min(pos) FILTER (WHERE NOT gone) AS first_pos
FROM n LEFT JOIN m ON n.stream = m.stream LEFT JOIN g ON n.stream = g.stream GROUP BY n.stream
