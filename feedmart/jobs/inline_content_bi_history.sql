-- uses: inline_content_monthly_load
-- Inline BI history: stage rows without lookup attributes, as DuckDB SQL.
SELECT load_period, year, monthcalendarnum, nnmmm, monthnum, monthtext, mfr_name, pn, partner, program,
       access_country_name, requested_language, "Impressions", "Viewport", "Interactions", "Interacted"
FROM inline_content_monthly_load
