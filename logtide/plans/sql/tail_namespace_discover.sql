WITH rr AS (SELECT min(reader) AS r FROM reader_cursors),
     c AS (SELECT DISTINCT stream, last_pos, saved_at FROM reader_cursors, rr WHERE reader = rr.r),
     span AS (SELECT epoch_us(min(saved_at)) AS lo, epoch_us(max(saved_at)) AS hi FROM c),
     t AS (SELECT make_timestamp(lo + (hi - lo) // 3) AS a FROM span),
     p AS (SELECT stream, max(last_pos) AS last_pos FROM (
              SELECT c.*, rank() OVER (PARTITION BY stream ORDER BY saved_at DESC) AS rk FROM c, t WHERE saved_at <= t.a)
            WHERE rk = 1 GROUP BY stream)
SELECT DISTINCT r.stream, r.pos, r.txid, r.payload
FROM log_records r LEFT JOIN p ON r.stream = p.stream
WHERE p.last_pos IS NULL OR r.pos > p.last_pos
