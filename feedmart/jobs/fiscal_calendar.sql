-- Calendar facts and labels of every delivered folder, as DuckDB SQL.
WITH f AS (
    SELECT drop_folder FROM commerce_feed UNION SELECT drop_folder FROM campaign_event_feed
    UNION SELECT drop_folder FROM asset_event_feed UNION SELECT drop_folder FROM inline_extract
    UNION SELECT drop_folder FROM injection_url_feed
), p AS (
    SELECT drop_folder, CAST(split_part(drop_folder, '-', 1) AS INTEGER) AS m, CAST(split_part(drop_folder, '-', 2) AS INTEGER) AS y FROM f
), c AS (
    SELECT *, CASE WHEN m <= 6 THEN y - 1 ELSE y END AS cy, (m + 5) % 12 + 1 AS cm FROM p
)
SELECT drop_folder, CAST(y * 100 + m AS INTEGER) AS load_period, y AS fiscal_year, m AS fiscal_month,
       CAST(cy AS INTEGER) AS calendar_year, CAST(cm AS INTEGER) AS calendar_month,
       lpad(CAST(m AS VARCHAR), 2, '0') || '-' || strftime(make_date(cy, cm, 1), '%b') AS label,
       strftime(make_date(cy, cm, 1), '%b') AS month_abbr,
       strftime(make_date(cy, cm, 1), '%B') AS month_name,
       'Q' || CAST((cm - 1) // 3 + 1 AS VARCHAR) AS calendar_quarter,
       'Q' || CAST(CAST(ceil(m / 3.0) AS INTEGER) AS VARCHAR) AS fiscal_quarter
FROM c
