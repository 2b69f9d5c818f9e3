WITH feed AS (
    SELECT teamApiId AS id, list_sort(list_distinct(list(teamLongName) FILTER (WHERE teamLongName IS NOT NULL))) AS names
    FROM team_feed WHERE teamApiId IS NOT NULL GROUP BY 1
),
tab AS (
    SELECT team_api_id AS id, list_sort(list_distinct(list(team_long_name) FILTER (WHERE team_long_name IS NOT NULL))) AS names
    FROM team_table WHERE team_api_id IS NOT NULL GROUP BY 1
)
SELECT
    coalesce(feed.id, tab.id) AS team_api_id,
    feed.id IS NOT NULL AS in_feed,
    tab.id IS NOT NULL AS in_table,
    coalesce(feed.names, CAST([] AS VARCHAR[])) AS feed_names,
    coalesce(tab.names, CAST([] AS VARCHAR[])) AS table_names
FROM feed FULL OUTER JOIN tab ON feed.id = tab.id
WHERE (feed.id IS NULL) <> (tab.id IS NULL)
   OR coalesce(feed.names, CAST([] AS VARCHAR[])) <> coalesce(tab.names, CAST([] AS VARCHAR[]))
