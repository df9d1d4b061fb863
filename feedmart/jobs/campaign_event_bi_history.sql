-- uses: campaign_event_monthly_load
-- Campaign dashboard rows of every period, label unguarded and countries restated, as DuckDB SQL.
SELECT load_period, "FiscalYear", replace(replace("Month of FiscalYear", '=', ''), '"', '') AS "Month of FiscalYear", "Month",
       "Campaign Topic", '' AS "MNA Hierarchy", "Campaign Name", "Partner Name", '' AS "Country Stage", "Region",
       CASE "Country Name" WHEN 'Russia' THEN 'Russian Federation' WHEN 'Korea, South' THEN 'Korea South'
            WHEN 'South Korea' THEN 'Korea South' ELSE "Country Name" END AS "Country Name",
       '' AS "Status", '' AS "Registered Date", "Partner Type", "Locale Name", '' AS "WeekNum", "Impressions",
       CAST(load_period % 100 AS INTEGER) AS "MonthNum", '' AS "Week Number", '' AS "Week End Date", "Click Throughs",
       "Contact Us", "Buy Now", '' AS "Total Downloads", "Microsite Click-withins"
FROM campaign_event_monthly_load
