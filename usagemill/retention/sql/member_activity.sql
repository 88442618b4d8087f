SELECT *
FROM (SELECT DISTINCT * FROM ${member_cohort_weeks}) LEFT JOIN ${active_days} USING (member_id)
