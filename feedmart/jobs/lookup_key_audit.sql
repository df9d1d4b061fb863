-- Null or repeated lookup keys, as DuckDB SQL.
WITH k AS (
    SELECT 'partner_map' AS lookup, 'partner_pre_aggregated' AS key_column, partner_pre_aggregated AS key_value,
           count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM partner_map x WHERE x.partner_pre_aggregated IS NOT DISTINCT FROM m.partner_pre_aggregated)) AS distinct_rows
    FROM partner_map m GROUP BY partner_pre_aggregated
    UNION ALL
    SELECT 'product_map', 'PN', "PN", count(*),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM product_map x WHERE x."PN" IS NOT DISTINCT FROM m."PN"))
    FROM product_map m GROUP BY "PN"
    UNION ALL
    SELECT 'geo_map', 'country_name', country_name, count(*),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM geo_map x WHERE x.country_name IS NOT DISTINCT FROM m.country_name))
    FROM geo_map m GROUP BY country_name
    UNION ALL
    SELECT 'locale_map', 'Lcid', CAST("Lcid" AS VARCHAR), count(*),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM locale_map x WHERE x."Lcid" IS NOT DISTINCT FROM m."Lcid"))
    FROM locale_map m GROUP BY "Lcid"
    UNION ALL
    SELECT 'price_map', 'concat', concat, count(*),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM price_map x WHERE x.concat IS NOT DISTINCT FROM m.concat))
    FROM price_map m GROUP BY concat
    UNION ALL
    SELECT 'campaign_topic_map', 'Asset', "Asset", count(*),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM campaign_topic_map x WHERE x."Asset" IS NOT DISTINCT FROM m."Asset"))
    FROM campaign_topic_map m GROUP BY "Asset"
    UNION ALL
    SELECT 'campaign_topic_map', 'campaign_name', campaign_name, count(*),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM campaign_topic_map x WHERE x.campaign_name IS NOT DISTINCT FROM m.campaign_name))
    FROM campaign_topic_map m GROUP BY campaign_name
    UNION ALL
    SELECT 'asset_code_map', 'Concat', "Concat", count(*),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM asset_code_map x WHERE x."Concat" IS NOT DISTINCT FROM m."Concat"))
    FROM asset_code_map m GROUP BY "Concat"
)
SELECT lookup, key_column, key_value, CAST(rows AS BIGINT) AS rows, CAST(distinct_rows AS BIGINT) AS distinct_rows
FROM k WHERE key_value IS NULL OR rows > 1
