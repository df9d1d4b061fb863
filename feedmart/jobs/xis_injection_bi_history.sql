-- uses: xis_injection_monthly_load
-- Injected-content BI rows: model blanked, label unguarded, as DuckDB SQL.
SELECT load_period, year, month, replace(replace(mm, '=', ''), '"', '') AS mm, mfr_name, pn, '' AS model, partner,
       access_country_name, requested_language, inline_content_impressions, inline_content_viewport,
       inline_content_interactions, "Url"
FROM xis_injection_monthly_load
