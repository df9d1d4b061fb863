-- uses: campaign_event_monthly_load, asset_event_monthly_load, gated_download_load
-- Campaign topics by month, from banner impression to gated download.
WITH facts AS (
  SELECT load_period, "Campaign Topic" AS topic, "Partner Name" AS partner, Impressions AS a, "Click Throughs" AS b, "Contact Us" AS c, NULL::BIGINT AS d, NULL::BIGINT AS e FROM campaign_event_monthly_load
  UNION ALL SELECT load_period, "Asset Topic", "Partner Name", NULL, NULL, NULL, eventcount, NULL FROM asset_event_monthly_load
  UNION ALL SELECT load_period, topic_name, partner_name, NULL, NULL, NULL, NULL, download FROM gated_download_load
)
SELECT load_period::INTEGER AS load_period, topic, coalesce(sum(a), 0)::BIGINT AS impressions, coalesce(sum(b), 0)::BIGINT AS click_throughs,
  coalesce(sum(c), 0)::BIGINT AS contacts, coalesce(sum(d), 0)::BIGINT AS asset_events, coalesce(sum(e), 0)::BIGINT AS downloads,
  count(DISTINCT partner) AS partners, coalesce(sum(b), 0)::DOUBLE / nullif(sum(a), 0) AS click_rate
FROM facts GROUP BY 1, 2
