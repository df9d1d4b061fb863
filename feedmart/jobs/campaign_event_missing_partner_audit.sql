-- Campaign-event rows over 1000 impressions with no partner, per row, as DuckDB SQL.
WITH latest AS (
    SELECT drop_folder, max(drop_time) AS drop_time FROM campaign_event_feed GROUP BY drop_folder
)
SELECT CAST(split_part(f.drop_folder, '-', 2) AS INTEGER) * 100 + CAST(split_part(f.drop_folder, '-', 1) AS INTEGER) AS load_period,
       f.partner_name, f.SubscriberId, f.campaign_impressions
FROM campaign_event_feed f JOIN latest l ON f.drop_folder = l.drop_folder AND f.drop_time = l.drop_time
WHERE f.partner_name IS NULL AND f.campaign_impressions > 1000
