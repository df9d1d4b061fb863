-- Deliveries with whole rows repeated inside them, as DuckDB SQL.
WITH c AS (
    SELECT 'commerce_feed' AS feed, drop_folder, drop_time, n FROM (SELECT *, count(*) AS n FROM commerce_feed GROUP BY ALL)
    UNION ALL SELECT 'campaign_event_feed', drop_folder, drop_time, n FROM (SELECT *, count(*) AS n FROM campaign_event_feed GROUP BY ALL)
    UNION ALL SELECT 'asset_event_feed', drop_folder, drop_time, n FROM (SELECT *, count(*) AS n FROM asset_event_feed GROUP BY ALL)
    UNION ALL SELECT 'inline_extract', drop_folder, drop_time, n FROM (SELECT *, count(*) AS n FROM inline_extract GROUP BY ALL)
    UNION ALL SELECT 'injection_url_feed', drop_folder, drop_time, n FROM (SELECT *, count(*) AS n FROM injection_url_feed GROUP BY ALL)
)
SELECT feed, drop_folder, drop_time, CAST(count(*) AS BIGINT) AS repeated_rows, CAST(sum(n - 1) AS BIGINT) AS extra_rows
FROM c WHERE n > 1 GROUP BY 1, 2, 3
