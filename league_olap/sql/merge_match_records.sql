SELECT record_id, doc_id, pos, fetched_at, round, date, time, team1, team2, score
FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY fetched_at DESC, doc_id DESC, pos DESC) AS rn
    FROM match_feed
)
WHERE rn = 1
