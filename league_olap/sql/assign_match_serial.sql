SELECT row_number() OVER (ORDER BY fetched_at, doc_id, pos) AS serial_id,
       record_id, doc_id, pos, fetched_at, round, date, time, team1, team2, score
FROM match_feed
