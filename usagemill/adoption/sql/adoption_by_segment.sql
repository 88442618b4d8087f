SELECT week_start, feature, plan_type, acquisition_channel,
       count(DISTINCT member_id) AS unique_users,
       count(DISTINCT member_id) FILTER (is_new) AS new_adopters,
       count(DISTINCT member_id) FILTER (is_repeat) AS repeat_users
FROM ${flag_new_or_repeat}
LEFT JOIN (SELECT DISTINCT member_id, plan_type, acquisition_channel FROM members) USING (member_id)
GROUP BY ALL
