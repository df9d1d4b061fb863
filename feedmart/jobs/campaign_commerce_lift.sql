-- Commerce sums of subscribers who were shown campaign banners in the month, and of the others.
WITH shopped AS (
  SELECT * FROM commerce_feed WHERE true QUALIFY drop_time = max(drop_time) OVER (PARTITION BY drop_folder)
), seen AS (
  SELECT * FROM campaign_event_feed WHERE true QUALIFY drop_time = max(drop_time) OVER (PARTITION BY drop_folder)
), exposed AS (
  SELECT drop_folder, SubscriberId FROM seen WHERE SubscriberId IS NOT NULL GROUP BY ALL HAVING sum(campaign_impressions) > 0
)
SELECT (split_part(s.drop_folder, '-', 2)::INTEGER * 100 + split_part(s.drop_folder, '-', 1)::INTEGER)::INTEGER AS load_period,
  e.SubscriberId IS NOT NULL AS exposed, count(DISTINCT s.SubscriberId) AS subscribers,
  coalesce(sum(Logos_served), 0)::BIGINT AS logos_served, coalesce(sum(Add_to_cart_qty), 0)::BIGINT AS cart_qty,
  sum(Add_to_cart_qty)::DOUBLE / nullif(sum(Logos_served), 0) AS cart_rate
FROM shopped s LEFT JOIN exposed e ON e.drop_folder = s.drop_folder AND e.SubscriberId = s.SubscriberId
WHERE s.SubscriberId IS NOT NULL GROUP BY 1, 2
