SELECT upper(sourceName) AS source_key, count(DISTINCT upper(canonicalName)) AS targets, count(*) AS alias_rows
FROM alias_feed
WHERE sourceName IS NOT NULL
GROUP BY 1
HAVING count(DISTINCT upper(canonicalName)) >= 2
