-- The members who have a signup date, with the earliest one.
SELECT member_id, min(signup_date) AS signup_date
FROM members
WHERE member_id IS NOT NULL AND signup_date IS NOT NULL
GROUP BY member_id
