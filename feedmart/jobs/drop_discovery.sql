-- Every delivery of every feed, as DuckDB SQL.
WITH d AS (
    SELECT 'commerce_feed' AS feed, drop_folder, drop_time, count(*) AS rows FROM commerce_feed GROUP BY 2, 3
    UNION ALL SELECT 'campaign_event_feed', drop_folder, drop_time, count(*) FROM campaign_event_feed GROUP BY 2, 3
    UNION ALL SELECT 'asset_event_feed', drop_folder, drop_time, count(*) FROM asset_event_feed GROUP BY 2, 3
    UNION ALL SELECT 'inline_extract', drop_folder, drop_time, count(*) FROM inline_extract GROUP BY 2, 3
    UNION ALL SELECT 'injection_url_feed', drop_folder, drop_time, count(*) FROM injection_url_feed GROUP BY 2, 3
), p AS (
    SELECT *, CAST(split_part(drop_folder, '-', 2) AS INTEGER) * 100 + CAST(split_part(drop_folder, '-', 1) AS INTEGER) AS load_period FROM d
)
SELECT a.feed, a.drop_folder, a.drop_time, a.load_period, CAST(a.rows AS BIGINT) AS rows,
       NOT EXISTS (SELECT 1 FROM p b WHERE b.feed = a.feed AND b.drop_folder = a.drop_folder AND b.drop_time > a.drop_time) AS is_latest,
       EXISTS (SELECT 1 FROM p b WHERE b.feed = a.feed AND b.load_period > a.load_period AND b.drop_time < a.drop_time) AS arrived_out_of_order
FROM p a
