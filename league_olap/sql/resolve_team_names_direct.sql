-- with: feed_names
SELECT DISTINCT
    n.raw_name, a.canonicalName AS canonical_name, t.teamApiId AS team_api_id, t.teamLongName AS team_long_name
FROM feed_names n
LEFT JOIN alias_feed a ON upper(a.sourceName) = upper(n.raw_name)
LEFT JOIN team_feed t ON upper(t.teamLongName) = upper(coalesce(a.canonicalName, n.raw_name))
