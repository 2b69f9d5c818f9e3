feed_names AS (
    SELECT team1 AS raw_name FROM match_feed WHERE team1 IS NOT NULL
    UNION
    SELECT team2 FROM match_feed WHERE team2 IS NOT NULL
)
