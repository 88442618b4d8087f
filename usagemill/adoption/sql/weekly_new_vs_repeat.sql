SELECT week_start,
       count(DISTINCT (member_id, feature)) FILTER (is_new) AS new_adopters,
       count(DISTINCT (member_id, feature)) FILTER (is_repeat) AS repeat_users
FROM ${flag_new_or_repeat}
WHERE event_date IS NOT NULL
GROUP BY week_start
