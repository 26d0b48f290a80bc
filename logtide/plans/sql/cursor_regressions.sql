WITH s AS (SELECT reader, stream, saved_at, max(last_pos) AS last_pos FROM reader_cursors GROUP BY reader, stream, saved_at),
     l AS (SELECT *, lag(saved_at) OVER w AS prev_saved_at, lag(last_pos) OVER w AS prev_last_pos, row_number() OVER w AS rn
           FROM s WINDOW w AS (PARTITION BY reader, stream ORDER BY saved_at))
SELECT reader, stream, saved_at, last_pos, prev_saved_at, prev_last_pos FROM l
WHERE rn > 1 AND (last_pos < prev_last_pos OR (last_pos IS NULL AND prev_last_pos IS NOT NULL))
