-- uses: asset_event_monthly_load
-- Asset dashboard rows of every period, as DuckDB SQL.
SELECT load_period, "Month" AS month, "Fiscal Year" AS year, CAST(load_period % 100 AS INTEGER) AS "Month_Num", "DisplayMonth",
       eventcount, "Partner Name", countryname, countrystage, region, partnertype, "Asset Type", "Asset Name",
       '' AS "Campaign Sponsor", "Partner Type", "Asset Topic", "Asset Sub", "Asset Sub-Topic", "2nd Level Sub-Topic", "Asset Code"
FROM asset_event_monthly_load
