-- How campaign-event countries are repaired, per original pair, as DuckDB SQL.
WITH latest AS (
    SELECT drop_folder, max(drop_time) AS drop_time FROM campaign_event_feed GROUP BY drop_folder
), cur AS (
    SELECT f.* FROM campaign_event_feed f JOIN latest l ON f.drop_folder = l.drop_folder AND f.drop_time = l.drop_time
    WHERE f.partner_name IS NOT NULL
), pairs AS (
    SELECT registered_country, country, count(*) AS rows FROM cur GROUP BY 1, 2
), fixed AS (
    SELECT *, coalesce(CASE WHEN country = 'USA' THEN 'United States' END, registered_country, country) AS step FROM pairs
)
SELECT registered_country, country,
       CASE step WHEN 'Russia' THEN 'Russian Federation' WHEN 'Korea, South' THEN 'Korea South'
                 WHEN 'South Korea' THEN 'Korea South' ELSE step END AS repaired,
       rows
FROM fixed
