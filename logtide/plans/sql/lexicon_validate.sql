WITH d AS (SELECT DISTINCT term, score FROM lexicon)
SELECT term, score,
       regexp_matches(term, '^\s|\s$') AS padded,
       (SELECT count(DISTINCT d2.score) FROM d d2 WHERE d2.term = d.term) > 1 AS conflict,
       (SELECT count(DISTINCT d2.term) FROM d d2 WHERE lower(d2.term) = lower(d.term)) > 1 AS case_variant,
       contains(regexp_replace(term, '^\s+|\s+$', '', 'g'), ' ') AS multiword
FROM d
