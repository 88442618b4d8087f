SELECT *,
       (metric_date - signup_date BETWEEN 6 AND 8) IS TRUE AS in_d7,
       (metric_date - signup_date BETWEEN 28 AND 32) IS TRUE AS in_d30,
       (metric_date - signup_date BETWEEN 88 AND 92) IS TRUE AS in_d90
FROM ${member_activity}
