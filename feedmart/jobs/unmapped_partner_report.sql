-- Feed partners unknown to the partner lookup, with a normalised candidate, as DuckDB SQL.
WITH lc AS (SELECT drop_folder, max(drop_time) AS t FROM commerce_feed GROUP BY 1),
le AS (SELECT drop_folder, max(drop_time) AS t FROM campaign_event_feed GROUP BY 1),
li AS (SELECT drop_folder, max(drop_time) AS t FROM inline_extract GROUP BY 1),
rows_ AS (
    SELECT 'commerce_feed' AS feed, f.partner AS partner, f.drop_folder FROM commerce_feed f JOIN lc ON f.drop_folder = lc.drop_folder AND f.drop_time = lc.t
    UNION ALL SELECT 'campaign_event_feed', f.partner_name, f.drop_folder FROM campaign_event_feed f JOIN le ON f.drop_folder = le.drop_folder AND f.drop_time = le.t
    UNION ALL SELECT 'inline_extract', f.partner, f.drop_folder FROM inline_extract f JOIN li ON f.drop_folder = li.drop_folder AND f.drop_time = li.t
), unknown AS (
    SELECT feed, partner, CAST(split_part(drop_folder, '-', 2) AS INTEGER) * 100 + CAST(split_part(drop_folder, '-', 1) AS INTEGER) AS load_period
    FROM rows_ r
    WHERE partner IS NOT NULL AND NOT EXISTS (SELECT 1 FROM partner_map p WHERE p.partner_pre_aggregated = r.partner)
), keys AS (
    SELECT DISTINCT partner_pre_aggregated AS k FROM partner_map WHERE partner_pre_aggregated IS NOT NULL
), cands AS (
    SELECT lower(regexp_replace(k, '^\s+|\s+$', '', 'g')) AS norm, count(*) AS n, min(k) AS cand FROM keys GROUP BY 1
), g AS (
    SELECT feed, partner, count(*) AS rows, min(load_period) AS first_period, max(load_period) AS last_period FROM unknown GROUP BY 1, 2
)
SELECT g.feed, g.partner, CAST(g.rows AS BIGINT) AS rows, CAST(g.first_period AS INTEGER) AS first_period,
       CAST(g.last_period AS INTEGER) AS last_period, CASE WHEN c.n = 1 THEN c.cand END AS candidate
FROM g LEFT JOIN cands c ON lower(regexp_replace(g.partner, '^\s+|\s+$', '', 'g')) = c.norm
