-- The vendor's rows for USA and Canada of each period's latest delivery, catalogue joined, as DuckDB SQL.
WITH latest AS (
    SELECT drop_folder, max(drop_time) AS drop_time FROM vendor_quarterly_feed GROUP BY drop_folder
), k AS (
    SELECT f.*, CAST(split_part(f.drop_folder, '-', 1) AS INTEGER) AS fm, CAST(split_part(f.drop_folder, '-', 2) AS INTEGER) AS fy
    FROM vendor_quarterly_feed f JOIN latest l ON f.drop_folder = l.drop_folder AND f.drop_time = l.drop_time
)
SELECT CAST(fy * 100 + fm AS INTEGER) AS load_period, "Year", "Month",
       'Q' || CAST(((fm + 5) % 12) // 3 + 1 AS VARCHAR) AS "Quarter", mfr_name, partner, pn, access_country_name,
       requested_language, program, "Labels", "Supcean", c.model_no AS "NewPN", c."Category", c.business_unit AS "Business Unit",
       "ProductId", inline_content_impressions, inline_content_viewport, inline_content_interactions, interacted_inline,
       video_play, feature_zoom, feature_hover, gallery_zoom, gallery_hover, hotspot_interactions, interactions_360,
       comptable_interactions
FROM k LEFT JOIN vendor_catalog_map c ON k.pn IS NOT DISTINCT FROM c."MPN"
WHERE partner IS NOT NULL AND NOT starts_with(partner, '1World') AND access_country_name IN ('USA', 'Canada')
