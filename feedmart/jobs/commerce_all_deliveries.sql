-- Measures of the commerce report rows of every delivery, superseded ones included.
SELECT f.drop_folder, f.drop_time, f.Logos_served AS logos,
  CASE WHEN f.Add_to_cart_qty > 0 THEN f.Add_to_cart_qty * CAST(replace(replace(pr.price, '$', ''), ',', '') AS DECIMAL(18, 2)) END AS revenue
FROM commerce_feed f
LEFT JOIN partner_map p ON f.partner IS NOT DISTINCT FROM p.partner_pre_aggregated
LEFT JOIN locale_map lc ON f.Lcid IS NOT DISTINCT FROM lc.Lcid
LEFT JOIN geo_map g ON f.CountryName IS NOT DISTINCT FROM g.country_name
LEFT JOIN price_map pr ON coalesce(f.Level_1, 'nan') || coalesce(f.Level_2, '') IS NOT DISTINCT FROM pr.concat
WHERE f.partner IS NOT NULL AND NOT starts_with(f.partner, '1W') AND NOT starts_with(f.partner, 'Dev Sandbox')
  AND NOT contains(f.Program, 'PLEASE_CHECK')
