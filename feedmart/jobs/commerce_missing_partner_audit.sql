-- High-traffic commerce rows with no partner, per row, as DuckDB SQL.
WITH latest AS (
    SELECT drop_folder, max(drop_time) AS drop_time FROM commerce_feed GROUP BY drop_folder
)
SELECT CAST(split_part(f.drop_folder, '-', 2) AS INTEGER) * 100 + CAST(split_part(f.drop_folder, '-', 1) AS INTEGER) AS load_period,
       f.partner, f.SubscriberId, f.Logos_served
FROM commerce_feed f JOIN latest l ON f.drop_folder = l.drop_folder AND f.drop_time = l.drop_time
WHERE f.partner IS NULL AND f.Logos_served > 1000
