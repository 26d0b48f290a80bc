WITH c AS (SELECT DISTINCT * FROM reader_cursors),
     latest AS (SELECT reader, stream, saved_at, max(last_pos) AS last_pos FROM (
                  SELECT c.*, rank() OVER (PARTITION BY reader, stream ORDER BY saved_at DESC) AS rk FROM c)
                WHERE rk = 1 GROUP BY reader, stream, saved_at),
     d AS (SELECT DISTINCT stream, pos FROM log_records)
SELECT l.reader, l.stream, l.saved_at, l.last_pos,
       (SELECT count(*) FROM d WHERE d.stream = l.stream AND (l.last_pos IS NULL OR d.pos > l.last_pos)) AS backlog
FROM latest l
