-- Redelivered folders: latest delivery against the one before it, as DuckDB SQL.
WITH d AS (
    SELECT 'commerce_feed' AS feed, drop_folder, drop_time, count(*) AS rows, coalesce(sum(Logos_served), 0) AS m FROM commerce_feed GROUP BY 2, 3
    UNION ALL SELECT 'campaign_event_feed', drop_folder, drop_time, count(*), coalesce(sum(campaign_impressions), 0) FROM campaign_event_feed GROUP BY 2, 3
    UNION ALL SELECT 'asset_event_feed', drop_folder, drop_time, count(*), coalesce(sum("EventCount"), 0) FROM asset_event_feed GROUP BY 2, 3
    UNION ALL SELECT 'inline_extract', drop_folder, drop_time, count(*), coalesce(sum(inline_content_impressions), 0) FROM inline_extract GROUP BY 2, 3
    UNION ALL SELECT 'injection_url_feed', drop_folder, drop_time, count(*), coalesce(sum("Inj"), 0) FROM injection_url_feed GROUP BY 2, 3
), r AS (
    SELECT *, row_number() OVER (PARTITION BY feed, drop_folder ORDER BY drop_time DESC) AS rk FROM d
)
SELECT a.feed, a.drop_folder, e.drop_time AS earlier_time, a.drop_time AS later_time,
       CAST(e.rows AS BIGINT) AS earlier_rows, CAST(a.rows AS BIGINT) AS later_rows,
       CAST(e.m AS BIGINT) AS earlier_measure, CAST(a.m AS BIGINT) AS later_measure
FROM r a JOIN r e ON a.feed = e.feed AND a.drop_folder = e.drop_folder AND a.rk = 1 AND e.rk = 2
