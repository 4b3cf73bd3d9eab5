-- Each row of ssh_input once for each of the two ticks whose window holds it.
SELECT host, rhost, authentication,
       time_bucket(INTERVAL 5 MINUTE, ts - INTERVAL 1 MICROSECOND)
           + to_minutes(unnest([5, 10])) AS tick
FROM ssh_input
