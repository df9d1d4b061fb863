-- uses: commerce_monthly_load
-- Runs of consecutive fiscal months in which a program served logos at a subscriber.
WITH months AS (
  SELECT "Subscriber ID" AS subscriber_id, "Program" AS program, load_period // 100 * 12 + load_period % 100 - 1 AS m, sum("Logos Served") AS logos
  FROM commerce_monthly_load WHERE "Subscriber ID" IS NOT NULL GROUP BY ALL HAVING sum("Logos Served") > 0
), starts AS (
  SELECT *, lag(m) OVER (PARTITION BY subscriber_id, program ORDER BY m) AS before FROM months
), numbered AS (
  SELECT *, sum(CASE WHEN before = m - 1 THEN 0 ELSE 1 END) OVER (PARTITION BY subscriber_id, program ORDER BY m) AS span FROM starts
), spans AS (
  SELECT subscriber_id, program, min(m) AS a, max(m) AS b, count(*) AS months, sum(logos)::BIGINT AS logos_served, first(m - before - 1 ORDER BY m) AS gap
  FROM numbered GROUP BY subscriber_id, program, span
)
SELECT subscriber_id, program, (a // 12 * 100 + a % 12 + 1)::INTEGER AS first_period, (b // 12 * 100 + b % 12 + 1)::INTEGER AS last_period,
  months, logos_served, gap::BIGINT AS gap_months, b // 12 * 100 + b % 12 + 1 < (SELECT max(load_period) FROM commerce_monthly_load) AS stopped
FROM spans
