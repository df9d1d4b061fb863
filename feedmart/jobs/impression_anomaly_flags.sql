-- uses: commerce_monthly_load
-- Partner-months far from the partner's own monthly norm, as DuckDB SQL.
WITH sums AS (
    SELECT "Partner (Pre-aggregated)" AS partner, load_period, CAST(sum("Logos Served") AS BIGINT) AS logos_served
    FROM commerce_monthly_load GROUP BY 1, 2
), stats AS (
    SELECT partner, count(*) AS n, avg(logos_served) AS mean, stddev_pop(logos_served) AS std FROM sums GROUP BY 1
), scored AS (
    SELECT s.partner, s.load_period, s.logos_served, st.mean, st.std,
           CASE WHEN st.std = 0 THEN NULL ELSE (s.logos_served - st.mean) / st.std END AS z
    FROM sums s JOIN stats st ON s.partner = st.partner
    WHERE st.n >= 6
)
SELECT partner, CAST(load_period AS INTEGER) AS load_period, logos_served, CAST(mean AS DOUBLE) AS mean,
       CAST(std AS DOUBLE) AS std, CAST(z AS DOUBLE) AS z, coalesce(z IS NOT NULL AND abs(z) > 3, false) AS flagged
FROM scored
