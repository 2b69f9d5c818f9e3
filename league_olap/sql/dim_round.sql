SELECT DISTINCT round, TRY_CAST(NULLIF(regexp_extract(round, '[0-9]+', 0), '') AS INTEGER) AS round_no
FROM match_feed
