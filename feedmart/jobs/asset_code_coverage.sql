-- uses: asset_event_monthly_load
-- Download keys with no asset code, as DuckDB SQL.
SELECT d, count(*) AS rows, CAST(coalesce(sum(eventcount), 0) AS BIGINT) AS events
FROM asset_event_monthly_load WHERE "Asset Code" IS NULL GROUP BY 1
