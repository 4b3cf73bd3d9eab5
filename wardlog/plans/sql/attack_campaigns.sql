-- uses: remote_failures
WITH RECURSIVE tried AS (
    SELECT DISTINCT rhost, user_name FROM remote_failures WHERE user_name <> ''
), rare AS (
    SELECT * FROM tried QUALIFY count(*) OVER (PARTITION BY user_name) <= 20
), links AS (
    SELECT a.rhost AS a, b.rhost AS b FROM rare a JOIN rare b USING (user_name)
    GROUP BY ALL HAVING count(*) >= 3
), chained AS (
    SELECT rhost, rhost AS other FROM tried
    UNION
    SELECT rhost, b FROM chained JOIN links ON other = a
)
SELECT rhost, min(other) AS campaign, count(*) AS campaign_size FROM chained GROUP BY rhost
