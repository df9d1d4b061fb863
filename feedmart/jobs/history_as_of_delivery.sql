-- uses: commerce_all_deliveries
WITH each AS (SELECT DISTINCT drop_folder, drop_time FROM commerce_feed),
kept AS (
  SELECT d.drop_folder AS as_folder, d.drop_time AS as_time, p.drop_folder, max(p.drop_time) AS drop_time
  FROM each d JOIN each p ON p.drop_time <= d.drop_time
  GROUP BY ALL
)
SELECT k.as_folder AS drop_folder, k.as_time AS drop_time,
  count(DISTINCT k.drop_folder)::BIGINT AS periods,
  count(r.drop_folder)::BIGINT AS row_count,
  coalesce(sum(r.logos), 0)::BIGINT AS logos_served,
  coalesce(sum(r.revenue), 0)::DECIMAL(18,2) AS total_revenue
FROM kept k LEFT JOIN commerce_all_deliveries r ON r.drop_folder = k.drop_folder AND r.drop_time = k.drop_time
GROUP BY ALL
