-- uses: commerce_monthly_load
-- Per period of the commerce history after loading every delivery in order, as DuckDB SQL.
WITH kept AS (
    SELECT CAST(split_part(drop_folder, '-', 2) AS INTEGER) * 100 + CAST(split_part(drop_folder, '-', 1) AS INTEGER) AS load_period,
           max(drop_time) AS delivered_at
    FROM commerce_feed GROUP BY drop_folder
), agg AS (
    SELECT load_period, count(*) AS row_count, sum("Logos Served") AS logos_served, sum("Total Revenue") AS total_revenue
    FROM commerce_monthly_load GROUP BY 1
)
SELECT CAST(k.load_period AS INTEGER) AS load_period, k.delivered_at, CAST(coalesce(a.row_count, 0) AS BIGINT) AS row_count,
       CAST(a.logos_served AS BIGINT) AS logos_served, CAST(a.total_revenue AS DECIMAL(18, 2)) AS total_revenue
FROM kept k LEFT JOIN agg a ON k.load_period = a.load_period
