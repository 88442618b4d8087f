WITH seen AS (
    SELECT DISTINCT member_id, session_start::DATE AS day
    FROM sessions WHERE member_id IS NOT NULL AND session_start IS NOT NULL
),
calendar AS (
    SELECT min(day) + unnest(generate_series(0, max(day) - min(day)))::INT AS report_date FROM seen
)
SELECT report_date,
       count(DISTINCT member_id) FILTER (day = report_date) AS dau,
       count(DISTINCT member_id) FILTER (day >= report_date - 6) AS wau,
       count(DISTINCT member_id) AS mau,
       dau / nullif(mau, 0) AS dau_mau_ratio
FROM calendar LEFT JOIN seen ON day BETWEEN report_date - 29 AND report_date
GROUP BY report_date
