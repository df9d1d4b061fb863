-- Per feed and period: rows, partnerless, internal partners, empty countries, as DuckDB SQL.
WITH r AS (
    SELECT 'commerce_feed' AS feed, drop_folder, drop_time, partner AS p, "CountryName" AS c FROM commerce_feed
    UNION ALL SELECT 'campaign_event_feed', drop_folder, drop_time, partner_name, country FROM campaign_event_feed
    UNION ALL SELECT 'asset_event_feed', drop_folder, drop_time, "SubscriberName", NULL FROM asset_event_feed
    UNION ALL SELECT 'inline_extract', drop_folder, drop_time, partner, access_country_name FROM inline_extract
    UNION ALL SELECT 'injection_url_feed', drop_folder, drop_time, partner_name, access_country_name FROM injection_url_feed
), latest AS (
    SELECT feed, drop_folder, max(drop_time) AS t FROM r GROUP BY 1, 2
), cur AS (
    SELECT r.*, CAST(split_part(r.drop_folder, '-', 2) AS INTEGER) * 100 + CAST(split_part(r.drop_folder, '-', 1) AS INTEGER) AS load_period
    FROM r JOIN latest l ON r.feed = l.feed AND r.drop_folder = l.drop_folder AND r.drop_time = l.t
)
SELECT feed, CAST(load_period AS INTEGER) AS load_period, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE p IS NULL) AS BIGINT) AS null_partner,
       CAST(count(*) FILTER (WHERE starts_with(p, '1W') OR starts_with(p, 'Dev Sandbox')) AS BIGINT) AS internal_partner,
       CAST(count(*) FILTER (WHERE c = '') AS BIGINT) AS empty_country
FROM cur GROUP BY 1, 2
