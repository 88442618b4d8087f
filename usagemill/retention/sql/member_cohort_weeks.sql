SELECT member_id, plan_type, acquisition_channel, signup_date,
       signup_date - (isodow(signup_date)::INT - 1) AS cohort_week
FROM members
