SELECT 'primary_key' AS rule, 'id' AS column_name,
       CAST((SELECT count(*) FROM match_table WHERE id IS NULL)
          + coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM match_table WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'unique', 'match_api_id',
       CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM match_table WHERE match_api_id IS NOT NULL GROUP BY match_api_id HAVING count(*) > 1)), 0) AS BIGINT)
UNION ALL
SELECT 'max_length', 'season', (SELECT count(*) FROM match_table WHERE length(season) > 20)
UNION ALL
SELECT 'max_length', 'result', (SELECT count(*) FROM match_table WHERE length(result) > 20)
UNION ALL
SELECT 'max_length', 'home_team', (SELECT count(*) FROM match_table WHERE length(home_team) > 150)
UNION ALL
SELECT 'max_length', 'away_team', (SELECT count(*) FROM match_table WHERE length(away_team) > 150)
