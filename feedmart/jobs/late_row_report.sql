-- Commerce rows from an earlier fiscal quarter than their folder, as DuckDB SQL.
WITH latest AS (
    SELECT drop_folder, max(drop_time) AS drop_time FROM commerce_feed GROUP BY drop_folder
), cur AS (
    SELECT f.*,
           CAST(split_part(f.drop_folder, '-', 2) AS INTEGER) AS fy,
           CAST(split_part(f.drop_folder, '-', 1) AS INTEGER) AS fm,
           TRY_CAST(regexp_extract(f.FiscalQuarter, '^Q([1-4])$', 1) AS INTEGER) AS rq
    FROM commerce_feed f JOIN latest l ON f.drop_folder = l.drop_folder AND f.drop_time = l.drop_time
)
SELECT CAST(fy * 100 + fm AS INTEGER) AS load_period, FiscalYear, FiscalQuarter, count(*) AS late_rows,
       CAST(coalesce(sum(Logos_served), 0) AS BIGINT) AS logos_served
FROM cur
WHERE FiscalYear IS NOT NULL AND rq IS NOT NULL
  AND (FiscalYear < fy OR (FiscalYear = fy AND rq < CAST(ceil(fm / 3.0) AS INTEGER)))
GROUP BY 1, 2, 3
