WITH in_files AS (
    SELECT DISTINCT user_id, try_cast(event_date[1:10] AS DATE) AS event_day, feature, event_name,
           TRUE AS is_filed
    FROM ${valid_records}
),
in_table AS (
    SELECT DISTINCT user_id, event_date AS event_day, feature, event_name, TRUE AS is_stored
    FROM ${exportable_events}
    WHERE event_date IN (SELECT event_day FROM in_files)
)
SELECT event_day, count(*) FILTER (is_filed AND is_stored) AS in_both,
       count(*) FILTER (is_stored IS NULL) AS only_files,
       count(*) FILTER (is_filed IS NULL) AS only_table
FROM in_files FULL JOIN in_table USING (user_id, event_day, feature, event_name)
GROUP BY event_day
