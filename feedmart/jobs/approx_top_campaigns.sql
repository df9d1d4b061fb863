-- Campaigns with at least one percent of their month's impressions (exact), as DuckDB SQL.
WITH latest AS (
    SELECT drop_folder, max(drop_time) AS drop_time FROM campaign_event_feed GROUP BY drop_folder
), cur AS (
    SELECT f.*, CAST(split_part(f.drop_folder, '-', 2) AS INTEGER) * 100 + CAST(split_part(f.drop_folder, '-', 1) AS INTEGER) AS load_period
    FROM campaign_event_feed f JOIN latest l ON f.drop_folder = l.drop_folder AND f.drop_time = l.drop_time
), sums AS (
    SELECT load_period, campaignname, coalesce(sum(campaign_impressions), 0) AS impressions FROM cur GROUP BY 1, 2
), totals AS (
    SELECT *, sum(impressions) OVER (PARTITION BY load_period) AS total FROM sums
)
SELECT CAST(load_period AS INTEGER) AS load_period, campaignname, CAST(impressions AS BIGINT) AS impressions
FROM totals WHERE campaignname IS NOT NULL AND impressions >= 0.01 * total
