-- uses: feed_lines
WITH priorities AS (
    SELECT line_id, try_cast(regexp_extract(message, '^<(\d{1,3})>', 1) AS INT) AS number,
           if(number <= 191, number // 8, NULL) AS f, if(number <= 191, number % 8, NULL) AS s
    FROM feed_lines
), routes AS (
    SELECT line_id, unnest([
               'forward', if(f IN (4, 10), 'auth.log', NULL), if(f NOT IN (4, 10), 'syslog', NULL),
               if(f = 0, 'kern.log', NULL), if(f = 2, 'mail.log', NULL),
               if(f = 2 AND s <= 3, 'mail.err', NULL), if(f = 7 AND s <= 2, 'news.crit', NULL),
               if(f = 7 AND s <= 3, 'news.err', NULL), if(f = 7 AND s <= 5, 'news.notice', NULL),
               if(s = 0, 'emergency', NULL),
               if(f IN (2, 3) OR f = 7 AND s <= 3 OR s >= 4, 'xconsole', NULL)]) AS destination,
           f AS facility, s AS severity
    FROM priorities
)
SELECT * FROM routes WHERE destination IS NOT NULL
