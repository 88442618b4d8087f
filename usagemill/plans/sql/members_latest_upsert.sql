SELECT member_id, plan_type, acquisition_channel, signup_date, loaded_at,
       min(loaded_at) OVER (PARTITION BY member_id) AS first_loaded_at
FROM members
WHERE member_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY member_id
    ORDER BY loaded_at DESC, signup_date DESC NULLS LAST, plan_type DESC NULLS LAST,
             acquisition_channel DESC NULLS LAST) = 1
