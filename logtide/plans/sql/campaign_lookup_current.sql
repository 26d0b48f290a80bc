SELECT campaign_id, ad_id, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY seq DESC) AS rn FROM campaign_ads)
WHERE rn = 1 AND ad_id IS NOT NULL
