-- uses: commerce_monthly_load
-- Cart product keys, priced rows and revenue, as DuckDB SQL.
SELECT "Concat", count(*) AS cart_rows, count("Unit Price") AS priced_rows,
       CAST(sum("Total Revenue") AS DECIMAL(18, 2)) AS revenue
FROM commerce_monthly_load
WHERE "Add to Cart Qty w/ Multiplier" > 0
GROUP BY 1
