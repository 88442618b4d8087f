-- Each different session that has a start, with its length if it can be measured.
SELECT DISTINCT *,
       CASE WHEN session_end >= session_start
            THEN (epoch_us(session_end) - epoch_us(session_start)) / 1e6 END AS seconds
FROM sessions
WHERE session_start IS NOT NULL
