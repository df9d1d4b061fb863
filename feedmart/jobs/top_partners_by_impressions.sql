-- uses: commerce_monthly_load
-- Ten partners with most logos served per period, as DuckDB SQL.
WITH sums AS (
    SELECT load_period, "Partner (Pre-aggregated)" AS partner, sum("Logos Served") AS logos_served
    FROM commerce_monthly_load GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY load_period ORDER BY logos_served DESC NULLS LAST, partner ASC) AS rank
    FROM sums
)
SELECT CAST(load_period AS INTEGER) AS load_period, CAST(rank AS INTEGER) AS rank, partner,
       CAST(logos_served AS BIGINT) AS logos_served
FROM ranked WHERE rank <= 10
