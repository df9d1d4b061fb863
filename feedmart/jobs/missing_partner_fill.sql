-- Suggested partner for subscribers with partnerless commerce rows, as DuckDB SQL.
WITH latest AS (
    SELECT drop_folder, max(drop_time) AS drop_time FROM commerce_feed GROUP BY drop_folder
), cur AS (
    SELECT f.* FROM commerce_feed f JOIN latest l ON f.drop_folder = l.drop_folder AND f.drop_time = l.drop_time
), counts AS (
    SELECT SubscriberId, partner, count(*) AS n FROM cur GROUP BY 1, 2
), nulls AS (
    SELECT SubscriberId, n AS null_rows FROM counts WHERE partner IS NULL
), best AS (
    SELECT SubscriberId, partner, n,
           row_number() OVER (PARTITION BY SubscriberId ORDER BY n DESC, partner ASC) AS rn
    FROM counts WHERE partner IS NOT NULL
)
SELECT z.SubscriberId, CAST(z.null_rows AS BIGINT) AS null_rows, b.partner AS filled_partner,
       CAST(coalesce(b.n, 0) AS BIGINT) AS support
FROM nulls z LEFT JOIN best b ON z.SubscriberId IS NOT DISTINCT FROM b.SubscriberId AND b.rn = 1
