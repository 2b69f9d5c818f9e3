SELECT 'primary_key' AS rule, 'id' AS column_name,
       CAST((SELECT count(*) FROM team_table WHERE id IS NULL)
          + coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM team_table WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'unique', 'team_api_id',
       CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM team_table WHERE team_api_id IS NOT NULL GROUP BY team_api_id HAVING count(*) > 1)), 0) AS BIGINT)
UNION ALL
SELECT 'not_null', 'team_api_id', (SELECT count(*) FROM team_table WHERE team_api_id IS NULL)
UNION ALL
SELECT 'max_length', 'team_long_name', (SELECT count(*) FROM team_table WHERE length(team_long_name) > 150)
UNION ALL
SELECT 'max_length', 'team_short_name', (SELECT count(*) FROM team_table WHERE length(team_short_name) > 50)
