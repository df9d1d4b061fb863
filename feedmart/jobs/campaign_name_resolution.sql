-- What the campaign lookup resolves each event campaign name to, as DuckDB SQL.
WITH latest AS (
    SELECT drop_folder, max(drop_time) AS drop_time FROM campaign_event_feed GROUP BY drop_folder
), names AS (
    SELECT f.campaignname, count(*) AS rows
    FROM campaign_event_feed f JOIN latest l ON f.drop_folder = l.drop_folder AND f.drop_time = l.drop_time
    WHERE f.campaignname IS NOT NULL GROUP BY 1
), entries AS (
    SELECT campaign_name, count(*) AS matches, min(true_name) AS true_name, min(campaign_topic) AS topic
    FROM campaign_topic_map WHERE campaign_name IS NOT NULL GROUP BY 1
)
SELECT n.campaignname, n.rows, CAST(coalesce(e.matches, 0) AS BIGINT) AS matches,
       CASE WHEN e.matches IS NULL THEN n.campaignname
            WHEN e.matches = 1 THEN CASE WHEN e.true_name IS NOT NULL AND e.true_name <> 'xxx' THEN e.true_name ELSE n.campaignname END
       END AS resolved,
       CASE WHEN e.matches = 1 THEN e.topic END AS topic
FROM names n LEFT JOIN entries e ON n.campaignname = e.campaign_name
