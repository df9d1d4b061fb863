-- uses: commerce_monthly_load
-- Commerce dashboard rows of every period, as DuckDB SQL.
SELECT load_period, "Program", "Fiscal Year",
       CAST(CASE WHEN load_period % 100 <= 6 THEN load_period // 100 - 1 ELSE load_period // 100 END AS INTEGER) AS "Calander Year",
       lpad(CAST(load_period % 100 AS VARCHAR), 2, '0') AS "Month_num",
       strftime(make_date(CAST(CASE WHEN load_period % 100 <= 6 THEN load_period // 100 - 1 ELSE load_period // 100 END AS BIGINT), CAST((load_period % 100 + 5) % 12 + 1 AS BIGINT), 1), '%b') AS "Month_text",
       "Partner Type", "User Country", "Region", "Cross Sell SKU Mfr", "1 - Product Type", "2 - Product Version",
       "3 - License/Product Type", "4 - License Count/Yrs", "Logos Served", "Hover Impressions", "Hover Rate", "View Details",
       "Add to Cart", "Add to Cart Qty w/ Multiplier", "Add to Cart Qty", "Partner Name (Aggregated)", "Unit Price", "Total Revenue"
FROM commerce_monthly_load
