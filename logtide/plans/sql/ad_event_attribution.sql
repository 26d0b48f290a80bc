WITH d AS (SELECT DISTINCT stream, pos, txid, payload FROM log_records WHERE starts_with(stream, 'adevents-')),
t AS (SELECT *, try(decode(payload)) AS text FROM d),
j AS (SELECT *, coalesce(text IS NOT NULL AND regexp_matches(text, '^[ \t\r\n]*\{') AND json_valid(text), false) AS obj FROM t),
f AS (SELECT stream, pos, txid, text IS NOT NULL AS ok, obj,
        CASE WHEN obj AND json_type(text, '$.user_id') = 'VARCHAR' THEN json_extract_string(text, '$.user_id') END AS user_id,
        CASE WHEN obj AND json_type(text, '$.page_id') = 'VARCHAR' THEN json_extract_string(text, '$.page_id') END AS page_id,
        CASE WHEN obj AND json_type(text, '$.ad_id') = 'VARCHAR' THEN json_extract_string(text, '$.ad_id') END AS ad_id,
        CASE WHEN obj AND json_type(text, '$.ad_type') = 'VARCHAR' THEN json_extract_string(text, '$.ad_type') END AS ad_type,
        CASE WHEN obj AND json_type(text, '$.event_type') = 'VARCHAR' THEN json_extract_string(text, '$.event_type') END AS event_type,
        CASE WHEN obj AND json_type(text, '$.ip_address') = 'VARCHAR' THEN json_extract_string(text, '$.ip_address') END AS ip_address,
        CASE WHEN obj AND json_type(text, '$.event_time') = 'VARCHAR' AND regexp_full_match(json_extract_string(text, '$.event_time'), '[0-9]+')
               THEN try_cast(json_extract_string(text, '$.event_time') AS BIGINT)
             WHEN obj AND json_type(text, '$.event_time') IN ('UBIGINT', 'BIGINT')
               THEN try_cast(json_extract(text, '$.event_time')::VARCHAR AS BIGINT) END AS event_ms
      FROM j),
ev AS (SELECT *, CASE WHEN NOT ok THEN 'bad_utf8' WHEN NOT obj THEN 'bad_json'
                      WHEN event_ms IS NULL OR event_ms < 0 OR user_id IS NULL OR page_id IS NULL OR ad_id IS NULL
                           OR ad_type IS NULL OR event_type IS NULL THEN 'missing_field' END AS reason
       FROM f),
v AS (SELECT * FROM ev WHERE reason IS NULL),
m AS (SELECT ad_id, arg_max(campaign_id, seq) AS campaign_id FROM campaign_ads WHERE ad_id IS NOT NULL GROUP BY ad_id),
mv AS (SELECT v.*, m.campaign_id FROM v LEFT JOIN m ON v.ad_id = m.ad_id),
c AS (SELECT p.stream, p.pos, p.user_id, p.campaign_id, p.event_ms, k.stream AS click_stream, k.pos AS click_pos,
        k.ad_id AS click_ad_id, k.event_ms AS click_ms,
        row_number() OVER (PARTITION BY p.stream, p.pos ORDER BY k.event_ms DESC NULLS LAST, k.stream, k.pos) AS rn
      FROM mv p LEFT JOIN mv k ON k.event_type = 'click' AND k.user_id = p.user_id AND k.campaign_id = p.campaign_id
           AND k.event_ms < p.event_ms
      WHERE p.event_type = 'purchase')
SELECT stream, pos, user_id, campaign_id, epoch_ms(event_ms) AS purchase_time, click_stream, click_pos, click_ad_id,
       epoch_ms(click_ms) AS click_time
FROM c WHERE rn = 1
