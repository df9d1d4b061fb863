-- Campaign sums of each folder's latest delivery.
SELECT (split_part(drop_folder, '-', 2)::INTEGER * 100 + split_part(drop_folder, '-', 1)::INTEGER)::INTEGER AS load_period,
  campaignname, drop_time AS delivered_at, count(*) AS row_count,
  coalesce(sum(campaign_impressions), 0)::BIGINT AS impressions, coalesce(sum(click_through), 0)::BIGINT AS click_throughs
FROM (SELECT * FROM campaign_event_feed WHERE true QUALIFY drop_time = max(drop_time) OVER (PARTITION BY drop_folder))
GROUP BY ALL
