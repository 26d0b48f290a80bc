WITH rr AS (SELECT min(reader) AS r FROM reader_cursors),
     c AS (SELECT DISTINCT stream, last_pos, saved_at FROM reader_cursors, rr WHERE reader = rr.r),
     span AS (SELECT epoch_us(min(saved_at)) AS lo, epoch_us(max(saved_at)) AS hi FROM c),
     t AS (SELECT make_timestamp(lo + (hi - lo) // 3) AS a, make_timestamp(lo + (2 * (hi - lo)) // 3) AS b FROM span),
     lo AS (SELECT stream, max(last_pos) AS from_pos FROM (
              SELECT c.*, rank() OVER (PARTITION BY stream ORDER BY saved_at DESC) AS rk FROM c, t WHERE saved_at <= t.a)
            WHERE rk = 1 GROUP BY stream),
     hi AS (SELECT stream, max(last_pos) AS until_pos FROM (
              SELECT c.*, rank() OVER (PARTITION BY stream ORDER BY saved_at DESC) AS rk FROM c, t WHERE saved_at <= t.b)
            WHERE rk = 1 GROUP BY stream)
SELECT DISTINCT r.stream, r.pos, r.txid, r.payload
FROM log_records r JOIN hi ON r.stream = hi.stream LEFT JOIN lo ON r.stream = lo.stream
WHERE hi.until_pos IS NOT NULL AND (lo.from_pos IS NULL OR r.pos > lo.from_pos) AND r.pos <= hi.until_pos
