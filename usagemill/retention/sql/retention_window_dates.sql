SELECT DISTINCT member_id, signup_date,
       signup_date + 6 AS d7_from, signup_date + 8 AS d7_to,
       signup_date + 28 AS d30_from, signup_date + 32 AS d30_to,
       signup_date + 88 AS d90_from, signup_date + 92 AS d90_to
FROM members
WHERE member_id IS NOT NULL
