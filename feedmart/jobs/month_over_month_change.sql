-- uses: commerce_monthly_load
-- Partner logos served against the preceding fiscal month, as DuckDB SQL.
WITH sums AS (
    SELECT "Partner (Pre-aggregated)" AS partner, load_period, CAST(sum("Logos Served") AS BIGINT) AS logos_served
    FROM commerce_monthly_load GROUP BY 1, 2
), paired AS (
    SELECT s.partner, s.load_period, s.logos_served, CAST(coalesce(p.logos_served, 0) AS BIGINT) AS prev_logos_served
    FROM sums s LEFT JOIN sums p
      ON p.partner = s.partner
     AND p.load_period = CASE WHEN s.load_period % 100 = 1 THEN (s.load_period // 100 - 1) * 100 + 12 ELSE s.load_period - 1 END
)
SELECT partner, CAST(load_period AS INTEGER) AS load_period, logos_served, prev_logos_served,
       CAST(logos_served - prev_logos_served AS BIGINT) AS change,
       CASE WHEN prev_logos_served = 0 THEN NULL ELSE CAST(logos_served - prev_logos_served AS DOUBLE) / prev_logos_served END AS change_pct
FROM paired
