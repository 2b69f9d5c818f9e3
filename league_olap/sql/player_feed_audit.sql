WITH readable AS (
    SELECT birthday,
        CASE WHEN regexp_full_match(birthday, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(birthday, '%Y-%m-%d') AS DATE)
             WHEN regexp_full_match(birthday, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN CAST(try_strptime(birthday, '%Y-%m-%d %H:%M:%S') AS DATE)
             WHEN regexp_full_match(birthday, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(birthday, '%d/%m/%Y') AS DATE)
        END AS born
    FROM player_feed
)
SELECT 'primary_key' AS rule, 'playerApiId' AS column_name,
       CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM player_feed GROUP BY playerApiId HAVING count(*) > 1 OR playerApiId IS NULL)), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'unique', 'playerFifaApiId',
       CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM player_feed WHERE playerFifaApiId IS NOT NULL GROUP BY playerFifaApiId HAVING count(*) > 1)), 0) AS BIGINT)
UNION ALL
SELECT 'not_null', 'playerName', (SELECT count(*) FROM player_feed WHERE playerName IS NULL)
UNION ALL
SELECT 'not_null', 'birthday', (SELECT count(*) FROM player_feed WHERE birthday IS NULL)
UNION ALL
SELECT 'not_null', 'height', (SELECT count(*) FROM player_feed WHERE height IS NULL)
UNION ALL
SELECT 'not_null', 'weight', (SELECT count(*) FROM player_feed WHERE weight IS NULL)
UNION ALL
SELECT 'unreadable', 'birthday', (SELECT count(*) FROM readable WHERE birthday IS NOT NULL AND born IS NULL)
UNION ALL
SELECT 'out_of_range', 'height', (SELECT count(*) FROM player_feed WHERE height < 120 OR height > 230)
UNION ALL
SELECT 'out_of_range', 'weight', (SELECT count(*) FROM player_feed WHERE weight < 80 OR weight > 350)
