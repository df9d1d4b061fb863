-- uses: commerce_monthly_load, campaign_event_monthly_load, asset_event_monthly_load, inline_content_monthly_load
-- Each feed's rows by the first rule that drops them, and the rows of its load.
WITH marked AS (
  SELECT 'commerce_feed' AS feed, drop_folder,
    CASE WHEN drop_time < max(drop_time) OVER (PARTITION BY drop_folder) THEN 's' WHEN partner IS NULL THEN 'n'
      WHEN starts_with(partner, '1W') OR starts_with(partner, 'Dev Sandbox') THEN 'i'
      WHEN Program IS NULL OR contains(Program, 'PLEASE_CHECK') THEN 'f' ELSE '' END AS why FROM commerce_feed
  UNION ALL
  SELECT 'campaign_event_feed', drop_folder,
    CASE WHEN drop_time < max(drop_time) OVER (PARTITION BY drop_folder) THEN 's' WHEN partner_name IS NULL THEN 'n' ELSE '' END FROM campaign_event_feed
  UNION ALL
  SELECT 'asset_event_feed', drop_folder,
    CASE WHEN drop_time < max(drop_time) OVER (PARTITION BY drop_folder) THEN 's' WHEN SubscriberName = 'Dev Sandbox // DEV' THEN 'i' ELSE '' END FROM asset_event_feed
  UNION ALL
  SELECT 'inline_extract', drop_folder, CASE WHEN drop_time < max(drop_time) OVER (PARTITION BY drop_folder) THEN 's' ELSE '' END FROM inline_extract
), counted AS (
  SELECT feed, (split_part(drop_folder, '-', 2)::INTEGER * 100 + split_part(drop_folder, '-', 1)::INTEGER)::INTEGER AS load_period, count(*) AS delivered,
    count(*) FILTER (why = 's') AS superseded, count(*) FILTER (why = 'n') AS no_partner, count(*) FILTER (why = 'i') AS internal, count(*) FILTER (why = 'f') AS flagged
  FROM marked GROUP BY ALL
), loads AS (
  SELECT 'commerce_feed' AS feed, load_period, count(*) AS loaded FROM commerce_monthly_load GROUP BY ALL
  UNION ALL SELECT 'campaign_event_feed', load_period, count(*) FROM campaign_event_monthly_load GROUP BY ALL
  UNION ALL SELECT 'asset_event_feed', load_period, count(*) FROM asset_event_monthly_load GROUP BY ALL
  UNION ALL SELECT 'inline_extract', load_period, count(*) FROM inline_content_monthly_load GROUP BY ALL
)
SELECT feed, load_period, delivered, superseded, no_partner, internal, flagged,
  coalesce(loaded, 0) - (delivered - superseded - no_partner - internal - flagged) AS added_by_lookups, coalesce(loaded, 0) AS loaded
FROM counted LEFT JOIN loads USING (feed, load_period)
