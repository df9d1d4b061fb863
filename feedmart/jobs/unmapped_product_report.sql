-- Feed part numbers missing from the product lookup, as DuckDB SQL.
WITH li AS (SELECT drop_folder, max(drop_time) AS t FROM inline_extract GROUP BY 1),
lu AS (SELECT drop_folder, max(drop_time) AS t FROM injection_url_feed GROUP BY 1),
rows_ AS (
    SELECT 'inline_extract' AS feed, f.pn AS pn, f.inline_content_impressions AS traffic FROM inline_extract f JOIN li ON f.drop_folder = li.drop_folder AND f.drop_time = li.t
    UNION ALL SELECT 'injection_url_feed', f."ClearMfPn", f."Inj" FROM injection_url_feed f JOIN lu ON f.drop_folder = lu.drop_folder AND f.drop_time = lu.t
), g AS (
    SELECT feed, pn, count(*) AS rows, CAST(coalesce(sum(traffic), 0) AS BIGINT) AS traffic
    FROM rows_ r WHERE pn IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_map p WHERE p."PN" = r.pn)
    GROUP BY 1, 2
)
SELECT feed, pn, CAST(rows AS BIGINT) AS rows, traffic,
       EXISTS (SELECT 1 FROM product_map p WHERE p."PN" = upper(g.pn)) AS upper_match
FROM g
