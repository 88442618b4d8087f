SELECT week_start, feature,
       count(DISTINCT member_id) AS unique_users,
       count(DISTINCT member_id) FILTER (is_new) AS new_adopters,
       count(DISTINCT member_id) FILTER (is_repeat) AS repeat_users
FROM ${flag_new_or_repeat}
GROUP BY week_start, feature
