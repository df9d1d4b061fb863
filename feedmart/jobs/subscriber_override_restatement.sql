-- uses: missing_partner_fill
-- Rows, logos and audited rows of each commerce period, with and without the filled-in partners.
WITH latest AS (
  SELECT *, (split_part(drop_folder, '-', 2)::INTEGER * 100 + split_part(drop_folder, '-', 1)::INTEGER)::INTEGER AS load_period
  FROM commerce_feed QUALIFY drop_time = max(drop_time) OVER (PARTITION BY drop_folder)
), both_ways AS (
  SELECT l.* EXCLUDE (partner), false AS changed, partner FROM latest l
  UNION ALL
  SELECT l.* EXCLUDE (partner), true, coalesce(m.filled_partner, l.partner) FROM latest l LEFT JOIN missing_partner_fill m ON m.SubscriberId = l.SubscriberId
), loaded AS (
  SELECT f.load_period, f.changed, count(*) AS n, sum(f.Logos_served) AS logos FROM both_ways f
  LEFT JOIN partner_map p ON f.partner IS NOT DISTINCT FROM p.partner_pre_aggregated
  LEFT JOIN locale_map lc ON f.Lcid IS NOT DISTINCT FROM lc.Lcid
  LEFT JOIN geo_map g ON f.CountryName IS NOT DISTINCT FROM g.country_name
  LEFT JOIN price_map pr ON coalesce(f.Level_1, 'nan') || coalesce(f.Level_2, '') IS NOT DISTINCT FROM pr.concat
  WHERE f.partner IS NOT NULL AND NOT starts_with(f.partner, '1W') AND NOT starts_with(f.partner, 'Dev Sandbox') AND NOT contains(f.Program, 'PLEASE_CHECK')
  GROUP BY ALL
), audited AS (SELECT load_period, changed, count(*) AS n FROM both_ways WHERE partner IS NULL AND Logos_served > 1000 GROUP BY ALL)
SELECT p.load_period,
  coalesce((SELECT n FROM loaded l WHERE l.load_period = p.load_period AND NOT changed), 0) AS rows_before,
  coalesce((SELECT n FROM loaded l WHERE l.load_period = p.load_period AND changed), 0) AS rows_after,
  coalesce((SELECT logos FROM loaded l WHERE l.load_period = p.load_period AND NOT changed), 0)::BIGINT AS logos_before,
  coalesce((SELECT logos FROM loaded l WHERE l.load_period = p.load_period AND changed), 0)::BIGINT AS logos_after,
  coalesce((SELECT n FROM audited a WHERE a.load_period = p.load_period AND NOT changed), 0) AS audit_before,
  coalesce((SELECT n FROM audited a WHERE a.load_period = p.load_period AND changed), 0) AS audit_after
FROM (SELECT DISTINCT load_period FROM latest) p
