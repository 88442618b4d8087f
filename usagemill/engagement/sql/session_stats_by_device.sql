SELECT date_trunc('week', session_start)::DATE AS week_start, device_type,
       count(*) AS n_sessions, count(DISTINCT member_id) AS members,
       count(*) - count(seconds) AS n_unmeasured, avg(seconds) AS mean_seconds,
       list(seconds ORDER BY seconds NULLS LAST)[(count(seconds) + 1) // 2] AS median_seconds
FROM ${session_lengths}
GROUP BY week_start, device_type
