-- uses: inline_content_monthly_load
-- Inline engagement per period, category and region, as DuckDB SQL.
SELECT load_period, "Category", "Region",
       CAST(coalesce(sum("Impressions"), 0) AS BIGINT) AS impressions,
       CAST(coalesce(sum("Interactions"), 0) AS BIGINT) AS interactions,
       CAST(coalesce(sum("Interacted"), 0) AS BIGINT) AS interacted,
       CASE WHEN coalesce(sum("Impressions"), 0) = 0 THEN NULL
            ELSE CAST(coalesce(sum("Interactions"), 0) AS DOUBLE) / coalesce(sum("Impressions"), 0) END AS rate
FROM inline_content_monthly_load GROUP BY 1, 2, 3
