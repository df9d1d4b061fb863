-- uses: vendor_quarterly_load
-- The vendor's quarters in total, by business unit and by category, with the leading partner.
WITH facts AS (
  SELECT *, coalesce(inline_content_impressions, 0) AS shown, coalesce(inline_content_interactions, 0) AS used,
    (load_period // 100 - CASE WHEN load_period % 100 <= 6 THEN 1 ELSE 0 END) * 4 + ((load_period % 100 + 5) % 12) // 3 AS q,
    list_sum([coalesce(x, 0) FOR x IN [video_play, feature_zoom, feature_hover, gallery_zoom, gallery_hover, hotspot_interactions, interactions_360, comptable_interactions]]) AS features
  FROM vendor_quarterly_load
), leveled AS (
  SELECT q, 'total' AS level, NULL::VARCHAR AS business_unit, NULL::VARCHAR AS category, partner, shown, used, features FROM facts
  UNION ALL SELECT q, 'unit', "Business Unit", NULL, partner, shown, used, features FROM facts
  UNION ALL SELECT q, 'category', "Business Unit", "Category", partner, shown, used, features FROM facts
), partners AS (
  SELECT q, level, business_unit, category, partner, sum(shown) AS shown FROM leveled GROUP BY ALL
), leaders AS (
  SELECT * FROM partners WHERE true QUALIFY row_number() OVER (PARTITION BY q, level, business_unit, category ORDER BY shown DESC, partner) = 1
), sums AS (
  SELECT q, level, business_unit, category, sum(shown)::BIGINT AS impressions, sum(used)::BIGINT AS interactions, sum(features)::BIGINT AS feature_uses
  FROM leveled GROUP BY ALL
)
SELECT (s.q // 4)::VARCHAR || '-Q' || (s.q % 4 + 1)::VARCHAR AS quarter, s.level, s.business_unit, s.category, s.impressions, s.interactions, s.feature_uses,
  s.interactions::DOUBLE / nullif(s.impressions, 0) AS interaction_rate, coalesce(p.impressions, 0)::BIGINT AS prev_impressions,
  (s.impressions - p.impressions)::DOUBLE / nullif(p.impressions, 0) AS growth, l.partner AS top_partner
FROM sums s
JOIN leaders l ON l.q = s.q AND l.level = s.level AND l.business_unit IS NOT DISTINCT FROM s.business_unit AND l.category IS NOT DISTINCT FROM s.category
LEFT JOIN sums p ON p.q = s.q - 1 AND p.level = s.level AND p.business_unit IS NOT DISTINCT FROM s.business_unit AND p.category IS NOT DISTINCT FROM s.category
