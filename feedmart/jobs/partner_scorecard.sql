-- uses: commerce_monthly_load, campaign_event_monthly_load, asset_event_monthly_load, inline_content_monthly_load
-- Sums of the four loads for each partner group and period.
WITH facts AS (
  SELECT "Partner (Pre-aggregated)" AS partner, load_period, "Logos Served" AS a, "Total Revenue" AS b, NULL::BIGINT AS c, NULL::BIGINT AS d, NULL::BIGINT AS e, NULL::BIGINT AS f, NULL::BIGINT AS g FROM commerce_monthly_load
  UNION ALL SELECT "Partner Name", load_period, NULL, NULL, Impressions, "Click Throughs", NULL, NULL, NULL FROM campaign_event_monthly_load
  UNION ALL SELECT "Partner Name", load_period, NULL, NULL, NULL, NULL, eventcount, NULL, NULL FROM asset_event_monthly_load
  UNION ALL SELECT partner, load_period, NULL, NULL, NULL, NULL, NULL, Impressions, Interactions FROM inline_content_monthly_load
), groups AS (
  SELECT partner_pre_aggregated AS partner, min(partner_name_aggregated) AS grouped FROM partner_map
  GROUP BY 1 HAVING count(DISTINCT partner_name_aggregated) = 1
)
SELECT coalesce(grouped, f.partner) AS partner_group, load_period, coalesce(sum(a), 0)::BIGINT AS logos_served, coalesce(sum(b), 0)::DECIMAL(18,2) AS revenue,
  coalesce(sum(c), 0)::BIGINT AS campaign_impressions, coalesce(sum(d), 0)::BIGINT AS click_throughs, coalesce(sum(e), 0)::BIGINT AS asset_events,
  coalesce(sum(f.f), 0)::BIGINT AS inline_impressions, coalesce(sum(g), 0)::BIGINT AS inline_interactions
FROM facts f LEFT JOIN groups USING (partner) WHERE f.partner IS NOT NULL GROUP BY 1, 2
