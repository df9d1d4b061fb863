-- uses: commerce_monthly_load, campaign_event_monthly_load, asset_event_monthly_load, inline_content_monthly_load, current_injection_url_feed
-- Stage rows and main measure per feed and period of a full backfill, as DuckDB SQL.
SELECT 'commerce_feed' AS feed, load_period, CAST(count(*) AS BIGINT) AS stage_rows, CAST(sum("Logos Served") AS BIGINT) AS measure FROM commerce_monthly_load GROUP BY 2
UNION ALL SELECT 'campaign_event_feed', load_period, count(*), CAST(sum("Impressions") AS BIGINT) FROM campaign_event_monthly_load GROUP BY 2
UNION ALL SELECT 'asset_event_feed', load_period, count(*), CAST(sum(eventcount) AS BIGINT) FROM asset_event_monthly_load GROUP BY 2
UNION ALL SELECT 'inline_extract', load_period, count(*), CAST(sum("Impressions") AS BIGINT) FROM inline_content_monthly_load GROUP BY 2
UNION ALL SELECT 'injection_url_feed', load_period, count(*), CAST(sum("Inj") AS BIGINT) FROM current_injection_url_feed GROUP BY 2
